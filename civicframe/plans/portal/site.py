"""URL structure and link patterns of a data portal."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when


@dataclass(frozen=True)
class Portal:
    """A portal whose index pages link to resource pages, which link to data files. Defaults to municipal waste data."""

    host: str = "http://portal.example"
    index_path: str = "/dataset/generacion-municipal?page="
    # Regexes for resource page links, data file links, and the file name within a data file link.
    resource_link: str = r"generacion(_|-)municipal.*resource"
    file_link: str = r"\.csv|\.xls"
    file_name: str = r"download/(.*\..*)$"

    def is_index(self, url: Column) -> Column:
        """Return whether the URL points to an index page."""
        return url.startswith(self.host + self.index_path)

    def resolve(self, href: Column) -> Column:
        """Prepend the host to links that start with ``/``. No other normalisation is applied."""
        return when(href.startswith("/"), concat(lit(self.host), href)).otherwise(href)


WASTE_PORTAL = Portal()
