"""Readers and parsers for the three raw inputs: the post feed, geo-tagged
post lines and labelled review lines."""

from postlytics.sources.geo import GEO_SCHEMA, geo_quarantine, load_geo_posts, parse_geo_lines
from postlytics.sources.lines import scan_text_lines
from postlytics.sources.posts import (
    POSTS_SCHEMA,
    earliest_copies,
    read_posts,
    unique_posts,
)
from postlytics.sources.reviews import (
    load_labelled_text,
    parse_labelled_lines,
    review_quarantine,
)

__all__ = [
    "GEO_SCHEMA",
    "POSTS_SCHEMA",
    "earliest_copies",
    "geo_quarantine",
    "load_geo_posts",
    "load_labelled_text",
    "parse_geo_lines",
    "parse_labelled_lines",
    "read_posts",
    "review_quarantine",
    "scan_text_lines",
    "unique_posts",
]
