"""Group rare spelling variants under a frequent word at edit distance 1.

Word counts are aggregated first to avoid skew: a word that makes up a third of the corpus becomes one row.
:mod:`zonecast.llm.partenum` finds the pairs of similar words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    explode_structs,
)
from zonecast.llm.partenum import find_near_pairs
from zonecast.llm.staging import (
    ROW_KEY,
    StagingArea,
    StagedTable,
    with_row_key,
    checkpoint_table,
    lookup,
    bloom_filtered_lookup,
    staging,
)
from zonecast.llm.texts import ddl_to_arrow_schema
from zonecast.storage.scratch import materialize

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_CORRECTION_SCHEMA = "struct<text: string, corrections: array<struct<start: int, found: string, replacement: string>>>"


@dataclass(frozen=True)
class VariantConfig:
    """Settings for grouping words with at least ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of a word at edit distance 1 that occurs at least ``dominance`` times as often.
    ``parts`` only tunes the similarity search.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5
    parts: int = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance < 2 or self.parts < 3:
            raise ValueError("min_length must be at least 1, dominance 2, and parts 3")


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return doc_id and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Texts and words may have
    any length. Other columns are ignored.
    """
    matches = project(
        documents,
        "doc_id",
        run=f"explode(regexp_extract_all(text, r'{_LETTER_PATTERN}{{{min_length},}}+', 0))",
    )
    # ``lower`` is several times faster, but would also lowercase non-ASCII letters.
    translated = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return project(
        matches,
        "doc_id",
        word=f"if(octet_length(run) = length(run), lower(run), {translated})",
    )


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per eligible word: word, form, root, n, n_near, form_n.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The most
    frequent of them (the smallest on ties) is the ``form`` if it meets the dominance threshold; otherwise form
    and form_n are null. ``root`` is the last word in the chain of forms and identifies the word's group.

    Words may be of any script and length. Null words and other columns are ignored; empty input gives empty output.
    """
    eligible = occurrences.select("word").where(f"length(word) >= {config.min_length}")
    with staging(occurrences.sparkSession) as stage:
        words = stage(
            aggregate(eligible, ["word"], n="count(1)").where(
                f"n >= {config.min_count}"
            )
        )
        symmetrize_expr = explode_structs(
            struct_of("word", "n", rarity="-other_n", near="other"),
            struct_of(word="other", n="other_n", rarity="-n", near="word"),
        )
        pairs = find_near_pairs(words, config.parts, stage).selectExpr(symmetrize_expr)
        candidates = aggregate(
            pairs,
            ["word", "n"],
            n_near="count(1)",
            best=f"min({struct_of('rarity', 'near')})",
        )
        dominant = derive(
            candidates, best=f"if(-best.rarity >= {config.dominance} * n, best, NULL)"
        )
        forms = stage(
            project(
                dominant, "word", "n_near", form="best.near", form_n="-best.rarity"
            ),
            at_most=words.count,
        )
        grouped = words.rows.join(forms.rows, "word", "left").join(
            _resolve_roots(forms, stage), "word", "left"
        )
        filled = derive(
            grouped, root="coalesce(root, word)", n_near="coalesce(n_near, 0)"
        )
        return materialize(
            filled.select("word", "form", "root", "n", "n_near", "form_n")
        )


def correct_spelling(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each run of letters in ``documents`` that matches a ``word`` in ``groups`` with its ``root``.

    ``groups`` is the result of :func:`group_variants`, or a trusted subset, since rare but valid words may
    also be grouped. Uppercase and capitalised words keep their case. The added ``corrections`` column lists each
    correction's ``start`` (a code point offset into the original text), the word ``found`` and its ``replacement``.

    Returns one row per input row, so duplicates are preserved and empty input gives empty output. Ids may be
    null or duplicated, null and empty texts are unchanged, and texts may have any length. Other columns are
    preserved, but an existing corrections column is overwritten. If a word has several roots, the smallest is
    used. Only texts that contain a variant are sent to the Python UDF.
    """
    with staging(documents.sparkSession) as stage:
        variants = stage(
            aggregate(groups.where("root != word"), ["word"], root="min(root)")
        )
        matches = bloom_filtered_lookup(
            extract_words(project(documents, "text", doc_id=ROW_KEY)), variants, "word"
        )
        variants_expr = f"collect_set({struct_of('word', 'root')})"
        row_variants = checkpoint_table(
            aggregate(
                derive(matches, row_key="doc_id"), ["row_key"], variants=variants_expr
            )
        )
    (result_field,) = ddl_to_arrow_schema(f"result {_CORRECTION_SCHEMA}")

    def correct_batch(texts: pa.Array, variant_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), variant_lists.to_pylist())
        return pa.array(
            [
                _correct_text(text, entries) if entries else None
                for text, entries in pairs
            ],
            result_field.type,
        )

    text_to_correct = F.expr(
        "if(variants IS NULL, NULL, make_valid_utf8(document.text))"
    )
    df = bloom_filtered_lookup(with_row_key(documents), row_variants, "row_key", "left")
    df = df.withColumn(
        "corrected",
        F.arrow_udf(correct_batch, _CORRECTION_SCHEMA)(text_to_correct, "variants"),
    )
    document = F.col("document").withField(
        "text", F.expr("coalesce(corrected.text, document.text)")
    )
    with_corrections = document.withField(
        "corrections", F.expr("coalesce(corrected.corrections, array())")
    )
    return df.select(with_corrections.alias("document")).select("document.*")


def _correct_text(text: str, variants: list[dict]) -> tuple[str, list[tuple]]:
    roots = {variant["word"]: variant["root"] for variant in variants}
    corrections = []

    def replace_match(match: re.Match) -> str:
        # Use bytes, whose case methods affect only ASCII letters.
        word_bytes = match[0].encode()
        if (root := roots.get(word_bytes.lower().decode())) is None:
            return match[0]
        apply_case = (
            bytes.upper
            if word_bytes.isupper()
            else bytes.capitalize if word_bytes[:1].isupper() else bytes
        )
        corrections.append(
            (match.start(), match[0], apply_case(root.encode()).decode())
        )
        return corrections[-1][-1]

    return re.sub(f"{_LETTER_PATTERN}+", replace_match, text), corrections


def _resolve_roots(forms: StagedTable, stage: StagingArea) -> DataFrame:
    """Resolve roots by pointer jumping until convergence. Chains are short, as counts grow geometrically along them."""
    pointers = stage(
        project(forms.rows.where("form IS NOT NULL"), "word", root="form"),
        moved="count(1)",
    )
    while pointers.figures["moved"]:
        joined = lookup(
            pointers.rows.select("word", "root"),
            pointers.select(root="word", beyond="root"),
            "root",
            "left",
        )
        updated = derive(joined, root="coalesce(beyond, root)")
        pointers = stage(updated, at_most=pointers.count, moved="count(beyond)")
    return pointers.rows.select("word", "root")
