"""Strict, single-pass parsing of raw JSON bodies."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonecast.functions.expressions import derive, prevent_inlining, project, text
from zonecast.functions.parsing import json_field, parse_timestamp

PAGE_METADATA_COLUMNS = {
    "page_id": "bigint",
    "feed": "string",
    "feed_key": "string",
    "fetched_at": "timestamp",
}

_END_SENTINEL = uuid.uuid4().hex


def parse_bodies(df: DataFrame) -> DataFrame:
    """Replace the string ``body`` with the variant ``document``, which is null unless the body is exactly one JSON value.

    Spark's parser stops after the first value. To detect trailing content, the body is wrapped in an array
    with an unpredictable sentinel, and is accepted only if the sentinel is parsed as the second element.

    JSON allows duplicate keys, in which case the last value is used. Spark only accepts them with
    ``spark.sql.variant.allowDuplicateKeys``, so this function enables that setting on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = derive(
        df,
        document=prevent_inlining(
            f"""try_parse_json(concat('[', body, ',"{_END_SENTINEL}"]'))"""
        ),
    )
    is_single_value = f"try_variant_get(document, '$[1]', 'string') = '{_END_SENTINEL}'"
    return derive(
        wrapped.drop("body"),
        document=prevent_inlining(
            f"IF({is_single_value}, try_variant_get(document, '$[0]'), NULL)"
        ),
    )


@dataclass(frozen=True)
class PageFormat:
    """The JSON path and schema of the ``content`` in the pages of a ``feed``.

    ``times`` is a SQL expression for the content's timestamps; ``defect`` is one for its rejection reason, if any.
    """

    feed: str
    path: str
    schema: str
    times: str
    defect: str

    def open(self, pages: DataFrame) -> DataFrame:
        """Parse this feed's pages, replacing ``body`` with ``content`` and ``reason``. Parsed pages pass through."""
        pages = pages.where(f"feed = {text(self.feed)}")
        if "body" not in pages.columns:
            return pages
        parsed = derive(
            parse_bodies(pages),
            content=prevent_inlining(json_field("document", self.path, self.schema)),
        )
        return project(
            parsed,
            *PAGE_METADATA_COLUMNS,
            "content",
            reason=f"IF(document IS NULL, 'invalid_json', {self.defect})",
        )

    def among(self, parsed_pages: DataFrame) -> DataFrame:
        """Select this feed's pages from :func:`parse_feed_pages` output, giving the same result as :meth:`open`."""
        feed_pages = derive(
            parsed_pages.where(f"feed = {text(self.feed)}"),
            content=f"{self.feed}_content",
        )
        return project(
            feed_pages,
            *PAGE_METADATA_COLUMNS,
            "content",
            reason=f"IF(is_json, {self.defect}, 'invalid_json')",
        )

    def rejected(self, pages: DataFrame) -> DataFrame:
        """Return the malformed pages, which yield no rows, with their rejection reason."""
        return (
            self.open(pages)
            .where("reason IS NOT NULL")
            .select(*PAGE_METADATA_COLUMNS, "reason")
            .distinct()
        )

    def with_range(self, parsed_pages: DataFrame) -> DataFrame:
        """Add the earliest and latest parseable timestamps of each valid page."""
        timestamps = prevent_inlining(
            f"IF(reason IS NULL, transform({self.times}, t -> {parse_timestamp('t')}), NULL)"
        )
        with_timestamps = derive(parsed_pages, times=timestamps)
        return project(
            with_timestamps,
            *parsed_pages.columns,
            first_ts="array_min(times)",
            last_ts="array_max(times)",
        )


def parse_feed_pages(pages: DataFrame, *formats: PageFormat) -> DataFrame:
    """Parse the pages of several feeds in one pass, producing one content column per feed."""
    parsed = parse_bodies(
        pages.where(f"feed IN ({', '.join(text(fmt.feed) for fmt in formats)})")
    )
    content_exprs = {
        f"{fmt.feed}_content": f"IF(feed = {text(fmt.feed)}, {json_field('document', fmt.path, fmt.schema)}, NULL)"
        for fmt in formats
    }
    return project(
        parsed, *PAGE_METADATA_COLUMNS, is_json="document IS NOT NULL", **content_exprs
    )
