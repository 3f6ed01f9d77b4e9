"""Spark jobs, organised by domain.

Each module first defines its logic as DataFrame transformations. Functions that take ``spark`` and ``data_dir`` are
entry points: they read the input tables from that directory and can be run by name from the command line. Jobs that
write output take an ``output_dir`` and write only to their own subdirectory of it. If it is omitted, they use a new
path under the cluster's shared directory.
"""
