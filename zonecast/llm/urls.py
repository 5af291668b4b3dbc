"""URL filtering by explicit rules, falling back to a tree of path templates learned per host.

Numbers, ids and segments that are rare for a host are replaced with wildcards. Pages are counted
per generalised path, and the trees are built from these counts and from all path segments.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    struct_of,
    text,
)
from zonecast.llm.staging import (
    StagingArea,
    StagedTable,
    lookup,
    bloom_filtered_lookup,
    staging,
)
from zonecast.llm.template_levels import learn_templates
from zonecast.storage.scratch import materialize

_URL_PATTERN = "(?s)://([^/?#]*)([^?#]*)"
_ADDRESS_KEY = struct_of("host", "path")
# Surrogate key for a host and path, so that exploded segment rows do not each repeat the full path.
_SHAPE_HASH = "unhex(sha2(concat_ws('/', host, segments), 256))"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict}")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning and classifying path templates.

    A segment is kept if at least ``min_support`` of a host's pages have it at the same depth; all others
    become ``*``. Sibling branches merge if none differs from the rest by more than ``merge_z`` standard
    errors, in its own label rate or a descendant's. A template is blocked if its fraction of unwanted
    pages, smoothed towards related templates with ``prior_strength`` pseudo-counts, reaches ``min_purity``.
    """

    min_support: int = 3
    merge_z: float = 1.96
    prior_strength: float = 2.0
    min_purity: float = 0.7


def split_urls(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` plus each URL's host and path, both empty if the URL is null or lacks ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    """
    host, path = (
        f"coalesce(regexp_extract(make_valid_utf8(url), '{_URL_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    return project(pages, *passthrough_cols, host=_ascii_lower_sql(host), path=path)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify pages (page_id, url, unwanted). Any number of them may be unlabelled (null ``unwanted``).

    Returns per input row: page_id, host, path, rule, verdict (``allow`` or ``block``), template and
    purity. The longest matching rule takes precedence, with ties going to the longer host and then to
    ``block``. If no rule matches, the template decides, allowing the page if there are no labels. Malformed URLs
    are grouped under the empty host. Ids may be null, rows are not deduplicated, and other columns are ignored.
    URLs may be of any length, and empty input gives empty output.

    A list of rules is inlined in the query plan. Pass large blocklists as a DataFrame (verdict, host,
    path), where a null path means ``/``, a null host matches nothing, and an invalid verdict raises an error.
    """
    with staging(pages.sparkSession) as stage:
        parsed_df = split_urls(pages, "page_id", "boolean(unwanted) AS unwanted")
        segmented = stage(
            derive(parsed_df, segments=_path_segments_sql()),
            labelled="count(unwanted)",
            bad="count_if(unwanted)",
        )
        paths = _generalise_paths(segmented, config, stage)
        base_rate = segmented.figures["bad"] / (
            segmented.figures["labelled"] + config.prior_strength
        )
        templates = stage(
            learn_templates(
                paths, base_rate, config.merge_z, config.prior_strength, stage
            )
        )
        leaf_key = struct_of("host", "leaf")
        keyed_df = lookup(
            derive(segmented.rows, shape=_SHAPE_HASH).drop("segments"),
            paths.select("shape", place=leaf_key),
            "shape",
        )
        scored_df = lookup(
            keyed_df, templates.select("template", "purity", place=leaf_key), "place"
        )
        if isinstance(rules, DataFrame):
            rule_matches = _match_stored_rules(segmented, rules, stage)
            with_rules_df = lookup(
                derive(scored_df, address=_ADDRESS_KEY), rule_matches, "address", "left"
            )
        else:
            with_rules_df = derive(scored_df, fit=_longest_rule_sql(rules))
        verdict_expr = f"coalesce(fit.verdict, if(purity >= {config.min_purity}D, 'block', 'allow')) AS verdict"
        return materialize(
            with_rules_df.selectExpr(
                "page_id",
                "host",
                "path",
                "fit.rule",
                verdict_expr,
                "template",
                "purity",
            )
        )


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _longest_rule_sql(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the longest matching rule's name and verdict. Rules are inlined in order of precedence."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    cases = (
        f"if(endswith('.' || host, {_ascii_lower_sql(text('.' + rule.host))}) AND startswith(path, {text(rule.path)}),"
        f" {struct_of(rule=text(rule.host + rule.path), verdict=text(rule.verdict))}, NULL)"
        for rule in sorted_rules
    )
    return f"coalesce({', '.join([*cases, 'cast(NULL AS struct<rule: string, verdict: string>)'])})"


def _match_stored_rules(
    pages: StagedTable, rules_df: DataFrame, stage: StagingArea
) -> StagedTable:
    """Return the highest-precedence rule, as ``fit``, for each ``address`` that matches a rule.

    Avoids joining a page to every rule for its host. For each domain the page belongs to, its path is truncated
    to each of that domain's rule prefix lengths, and the resulting prefixes are used as equi-join keys.
    """
    normalised_df = project(
        rules_df,
        "verdict",
        domain=_ascii_lower_sql("host"),
        prefix="coalesce(path, '/')",
    )
    deduplicated_df = aggregate(
        normalised_df,
        ["domain", "prefix"],
        verdict="max(verdict)",
        valid="every(verdict <=> 'allow' OR verdict <=> 'block')",
    )
    rules = stage(
        deduplicated_df,
        invalid="count_if(NOT valid)",
        depth="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    if rules.figures["invalid"]:
        raise DataQualityError(
            f"{rules.figures['invalid']} rules neither allow nor block"
        )
    prefix_lengths = stage(
        aggregate(rules.rows, ["domain"], lengths="collect_set(length(prefix))"),
        at_most=rules.count,
    )

    depths_expr = (
        f"sequence(1, least(size(split(host, '[.]')), {rules.figures['depth']}))"
    )
    domains_expr = f"explode(transform({depths_expr}, depth -> substring_index(host, '.', -depth)))"
    domains_df = bloom_filtered_lookup(
        project(pages.rows, address=_ADDRESS_KEY, domain=domains_expr),
        prefix_lengths,
        "domain",
    )
    exploded_df = derive(
        domains_df, cut="explode(filter(lengths, n -> n <= length(address.path)))"
    )
    candidates_df = project(
        exploded_df,
        "address",
        wanted=struct_of("domain", prefix="left(address.path, cut)"),
    )
    name_expr = "domain || prefix"
    match_expr = struct_of(
        length=f"length({name_expr})",
        host_length="length(domain)",
        verdict="verdict",
        rule=name_expr,
    )
    matches_df = lookup(
        candidates_df,
        rules.select(wanted=struct_of("domain", "prefix"), fit=match_expr),
        "wanted",
    )
    return stage(
        aggregate(matches_df, ["address"], fit="max(fit)"), at_most=pages.count
    )


def _path_segments_sql() -> str:
    """Build SQL that splits a path into segments, replacing long hex ids with ``{id}`` and other digit runs with ``{n}``."""
    segments_expr = "regexp_extract_all(path, '[^/]+', 0)"
    normalise_expr = "regexp_replace(regexp_replace(part, '(?i)^(?=.*[0-9])[0-9a-f-]{16,}$', '{id}'), '[0-9]+', '{n}')"
    return f"transform({segments_expr}, part -> {normalise_expr})"


def _generalise_paths(
    pages: StagedTable, config: TemplateTreeConfig, stage: StagingArea
) -> StagedTable:
    """Return the host, label counts and ``leaf`` per ``shape``. ``leaf`` is the path with rare segments replaced by ``*``."""
    count_exprs = {
        "pages": "count(1)",
        "labelled": "count(unwanted)",
        "unwanted": "count_if(unwanted)",
    }
    path_counts_df = derive(
        aggregate(pages.rows, ["host", "segments"], **count_exprs), shape=_SHAPE_HASH
    )
    paths = stage(path_counts_df, at_most=pages.count)
    segments_df = paths.rows.selectExpr(
        "shape", "host", *count_exprs, "posexplode_outer(segments) AS (depth, segment)"
    )
    keyed_df = derive(segments_df, step=struct_of("host", "depth", "segment"))
    frequent_df = aggregate(keyed_df, ["step"], support="sum(pages)").where(
        f"support >= {config.min_support}"
    )
    with_support_df = lookup(
        keyed_df, stage(frequent_df, at_most=paths.count), "step", "left"
    )
    wildcards = array_of(map(text, ("{n}", "{id}")))
    is_rare = f"support IS NULL AND NOT array_contains({wildcards}, segment)"
    segment_expr = struct_of("depth", name=f"if({is_rare}, '*', segment)")
    leaf_expr = f"array_join(sort_array(collect_list({segment_expr})).name, '/')"
    return stage(
        aggregate(
            with_support_df, ["shape", "host", "labelled", "unwanted"], leaf=leaf_expr
        ),
        at_most=paths.count,
    )
