"""Typed sources and file sinks."""

from revlens.sources.json_lines import malformed_lines, parse_lines, read_json_lines, split_feed
from revlens.sources.schemas import (BUSINESS_SCHEMA, CHECKIN_SCHEMA, DECLARED, REVIEW_SCHEMA,
                                     REVIEWER_SCHEMA, TIP_SCHEMA)
from revlens.sources.tables import (conform, load, load_businesses, load_checkins, load_reviewers,
                                    load_reviews, load_tips, read_table)

__all__ = [
    "BUSINESS_SCHEMA", "CHECKIN_SCHEMA", "DECLARED", "REVIEW_SCHEMA", "REVIEWER_SCHEMA",
    "TIP_SCHEMA", "conform", "load", "load_businesses", "load_checkins", "load_reviewers",
    "load_reviews", "load_tips", "malformed_lines", "parse_lines", "read_json_lines",
    "read_table", "split_feed",
]
