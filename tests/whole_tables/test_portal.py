"""Validate the jobs that process stored portal pages against the standard library's HTML parser."""

import re

import pytest

from civicframe.plans.portal.downloads import download_backlog, file_manifest
from civicframe.plans.portal.links import distinct_links, page_links, portal_crawl_depth
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, group_rows_by

HOST = "http://portal.example"
INDEX = f"{HOST}/dataset/generacion-municipal?page="


@pytest.fixture(scope="module")
def anchors(data):
    return [
        (page["url"], page["fetched_at"], position, href)
        for page in data.rows("portal_pages")
        for position, href in enumerate(brute_force.hrefs(page["html"]), 1)
    ]


@pytest.fixture(scope="module")
def resolved(anchors):
    anchors_with_href = [anchor for anchor in anchors if anchor[-1] is not None]
    return sorted(
        (*key, HOST + href if href.startswith("/") else href)
        for *key, href in anchors_with_href
    )


@pytest.fixture(scope="module")
def manifest(anchors):
    links = [(url, href) for url, _, _, href in anchors if href]
    index_hrefs = {href for url, href in links if url.startswith(INDEX)}
    resource_urls = {
        HOST + href
        for href in index_hrefs
        if re.search("generacion(_|-)municipal.*resource", href)
    }
    file_urls = {
        href
        for url, href in links
        if url in resource_urls and (".csv" in href or ".xls" in href)
    }
    file_name_matches = {url: re.search(r"download/.*\..*$", url) for url in file_urls}
    return [
        (url, match and match[0].removeprefix("download/"))
        for url, match in file_name_matches.items()
    ]


def test_page_links(spark, data, anchors):
    assert_rows_equal(page_links(spark, data.path), anchors)


def test_distinct_links(spark, data, resolved):
    stored_urls = {
        page["url"] for page in data.rows("portal_pages") if page["html"] is not None
    }
    expected = [
        (link, position, len(rows), len({url for url, *_ in rows}), link in stored_urls)
        for position, (link, rows) in enumerate(
            group_rows_by([link for link in resolved if link[-1]], -1).items(), 1
        )
    ]
    assert_rows_equal(distinct_links(spark, data.path), expected)


def test_crawl_depth(spark, data, resolved):
    urls = {page["url"] for page in data.rows("portal_pages")}
    outgoing_links = group_rows_by(resolved, 0)
    visited, next_frontier = {}, {
        url: (0, None) for url in urls if url.startswith(INDEX)
    }
    while next_frontier:
        visited |= next_frontier
        frontier = sorted(next_frontier)
        next_frontier = {}
        for url in frontier:
            for *_, target in outgoing_links[url]:
                if target in urls and target not in visited:
                    next_frontier.setdefault(target, (visited[url][0] + 1, url))
    assert_rows_equal(
        portal_crawl_depth(spark, data.path),
        [(url, *visited.get(url, (None, None))) for url in urls],
    )


def test_file_manifest(spark, data, manifest):
    assert_rows_equal(file_manifest(spark, data.path), manifest)


def test_download_backlog(spark, data, manifest):
    file_sizes = {
        file["file_name"]: len(file["content"]) for file in data.rows("waste_files")
    }
    manifest_by_name = group_rows_by(manifest, 1)
    expected = []
    for name in (manifest_by_name.keys() | file_sizes.keys()) - {None}:
        urls = [url for url, _ in manifest_by_name[name]]
        status = (
            "unlisted" if not urls else "stored" if name in file_sizes else "pending"
        )
        expected.append(
            (name, status, len(urls), min(urls, default=None), file_sizes.get(name))
        )
    assert_rows_equal(download_backlog(spark, data.path), expected)
