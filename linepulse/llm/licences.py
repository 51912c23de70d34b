"""Licence detection using the Dice coefficient over word bigrams, implemented with DataFrame operations only.

A licence may be a whole file or one line of an article, so the full text and each paragraph, line and sentence are
compared with the templates. Two filters prune comparisons that cannot reach the threshold ``t``. The length filter
only compares a passage with templates whose bigram count is within a factor of ``t / (2 - t)`` of its own. A match
must also share at least that fraction of a template's bigrams, so it must overlap any subset larger than the
remainder. The prefix filter uses this to skip texts that lack certain keywords. The scan needs no shuffle or join.

A licence may also span several paragraphs of a longer text. The text is therefore split into segments at line and
sentence boundaries, and runs of consecutive segments are scored in a single pass. A run is extended, over any number
of segments, until it has more out-of-vocabulary (OOV) bigrams than a match with the largest template allows.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    btrim,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from linepulse.llm.columns import bind_once, document_id, document_text
from linepulse.llm.licence_templates import default_templates
from linepulse.toolkit.frames import evaluate_once

DICE_THRESHOLD = 0.8
MAX_TEMPLATE_CHARACTERS = 4_000_000
ROUNDING_TOLERANCE = 1e-9
TEMPLATES_SCHEMA = (
    "array<struct<licence: string, fewest: int, most: int, bigrams: array<string>>>"
)
MATCHES_SCHEMA = "array<struct<dice: double, licence: string, passage: string>>"
COPYRIGHT_PATTERN = r"(?m)^[^\p{L}\n]{0,8}copyright +(?:\(c\)|©|\d{4})[^.\n]*?(?=all rights reserved|\.|$)"
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
LINE_BREAK = r"[\r\n]+"
SENTENCE_BREAK = r"(?<=[.!?])\s+"
SEGMENT_PATTERN = rf"(?s).+?(?:{SENTENCE_BREAK}|{LINE_BREAK}|\z)"
RUNS_SCHEMA = (
    "array<struct<dice: double, licence: string, evidence: int, first: int, last: int>>"
)
ACTIVE_RUNS_SCHEMA = (
    "array<struct<first: int, familiar: array<string>, foreign: array<string>>>"
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Detect the licences in each document. ``templates`` contains (licence name, licence text) pairs.

    Texts are lowercased, stripped of copyright statements and tokenised into alphanumeric words. A passage matches
    its most similar template if their Dice coefficient is at least ``threshold``. Returns one row per input row:
    ``doc_id``, the best match's ``licence`` and ``dice`` (null if there is no match), ``licences`` (all detected
    names, sorted) and ``matches`` (best first, each with its passage). Ties go to the name that sorts last. Null,
    empty and one-word texts never match, long texts are not truncated, and rows are processed independently
    regardless of id. Other columns are ignored, and empty input produces an empty result.

    When runs of lines or sentences overlap, only the best is kept, plus any enclosing run with higher ``evidence``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    templates = default_templates() if templates is None else templates
    templates_col, keywords, max_oov = _prepare_templates(
        documents.sparkSession, templates, threshold
    )

    def has_keyword(words: Column) -> Column:
        return exists(words, lambda word: word.isin(keywords))

    def match_passage(passage: Column) -> Column:
        def match_bigrams(bigrams: Column) -> Column:
            return bind_once(
                _find_best_template(templates_col, bigrams, size(bigrams)),
                lambda best: _build_match(best, passage),
            )

        return bind_once(
            _extract_words(passage),
            lambda words: when(
                has_keyword(words), bind_once(_distinct_bigrams(words), match_bigrams)
            ),
        )

    def match_runs(segments: Column) -> Column:
        def run_to_match(run: Column) -> Column:
            passage = array_join(
                F.slice(segments, run["first"] + 1, run["last"] - run["first"] + 1), ""
            )
            return _build_match(run, btrim(passage, lit(" \t\n\v\f\r")))

        runs = bind_once(
            transform(segments, _extract_words),
            lambda words: _find_matching_runs(words, templates_col, max_oov, threshold),
        )
        return array_distinct(transform(_drop_overlapping_runs(runs), run_to_match))

    text = col("text")
    splits = (
        split(text, pattern)
        for pattern in (PARAGRAPH_BREAK, LINE_BREAK, SENTENCE_BREAK)
    )
    passages = array_distinct(concat(array(text), *splits))
    hits = F.filter(
        transform(passages, match_passage),
        lambda match: match["dice"] >= threshold - ROUNDING_TOLERANCE,
    )
    run_hits = bind_once(regexp_extract_all(text, lit(SEGMENT_PATTERN), 0), match_runs)
    hits = bind_once(
        hits,
        lambda passage_hits: concat(
            passage_hits,
            F.filter(run_hits, lambda run: ~_is_duplicate_match(run, passage_hits)),
        ),
    )
    matches = when(
        has_keyword(_extract_words(text)), sort_array(hits, asc=False)
    ).otherwise(array().cast(MATCHES_SCHEMA))
    scanned = evaluate_once(
        documents.select(document_id(), document_text().alias("text")),
        "matches",
        matches,
    )
    best_match = get("matches", 0)
    return scanned.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        sort_array(array_distinct("matches.licence")).alias("licences"),
        "matches",
    )


def _find_best_template(templates: Column, bigrams: Column, count: Column) -> Column:
    """Return the best template for a passage with ``count`` bigrams. ``bigrams`` may omit OOV bigrams.

    ``evidence`` is the number of passage bigrams present in the template minus the number absent from it.
    """

    def score_template(template: Column) -> Column:
        def build_score(overlap: Column) -> Column:
            dice = 2 * overlap / (count + size(template["bigrams"]))
            evidence = 2 * overlap - count
            return struct(
                dice.alias("dice"),
                template["licence"].alias("licence"),
                evidence.alias("evidence"),
            )

        return bind_once(
            size(array_intersect(bigrams, template["bigrams"])), build_score
        )

    candidates = F.filter(
        templates, lambda template: count.between(template["fewest"], template["most"])
    )
    return array_max(transform(candidates, score_template))


def _build_match(best: Column, passage: Column) -> Column:
    return struct(
        best["dice"].alias("dice"),
        best["licence"].alias("licence"),
        passage.alias("passage"),
    )


def _is_duplicate_match(match: Column, matches: Column) -> Column:
    def is_duplicate_of(other: Column) -> Column:
        same_result = (other["dice"] == match["dice"]) & (
            other["licence"] == match["licence"]
        )
        return same_result & other["passage"].contains(match["passage"])

    return exists(matches, is_duplicate_of)


def _find_matching_runs(
    words: Column, templates: Column, max_oov: int, threshold: float
) -> Column:
    """Return the runs (segments ``first`` to ``last``) that match a template, given each segment's ``words``."""
    empty_words = array().cast("array<string>")
    ratio = threshold / (2 - threshold)

    def build_run(first: Column, in_vocab: Column, oov: Column) -> Column:
        return struct(
            first.alias("first"), in_vocab.alias("familiar"), oov.alias("foreign")
        )

    def build_state(last_word: Column, active_runs: Column, matches: Column) -> Column:
        return struct(
            last_word.alias("last_word"),
            active_runs.alias("growing"),
            matches.alias("found"),
        )

    def count_bigrams(run: Column) -> Column:
        return size(run["familiar"]) + size(run["foreign"])

    def update_runs(runs: Column, added: Column, new_run: Column) -> Column:
        def extend_run(run: Column) -> Column:
            return build_run(
                run["first"],
                *(
                    array_union(run[field], added[field])
                    for field in ("familiar", "foreign")
                ),
            )

        # Each run contains the next, so equal counts imply equal bigrams. Deduplicate to limit runs in repetitive text.
        def deduplicate(nested_runs: Column) -> Column:
            return F.filter(
                nested_runs,
                lambda run, i: ~count_bigrams(run).eqNullSafe(
                    count_bigrams(get(nested_runs, i + 1))
                ),
            )

        # A run that starts with only OOV bigrams cannot outscore the run that starts one segment later.
        candidates = F.filter(
            transform(runs, extend_run), lambda run: size(run["familiar"]) > 0
        )
        viable_runs = F.filter(
            concat(candidates, array(new_run)),
            lambda run: size(run["foreign"]) <= max_oov,
        )
        return bind_once(viable_runs, deduplicate)

    def find_matches(runs: Column, last: Column) -> Column:
        def score_run(run: Column) -> Column:
            def add_span(best: Column) -> Column:
                return best.withField("first", run["first"]).withField("last", last)

            return bind_once(
                _find_best_template(templates, run["familiar"], count_bigrams(run)),
                add_span,
            )

        candidates = F.filter(
            runs,
            lambda run: size(run["familiar"])
            >= ratio * count_bigrams(run) - ROUNDING_TOLERANCE,
        )
        return F.filter(
            transform(candidates, score_run),
            lambda run: run["dice"] >= threshold - ROUNDING_TOLERANCE,
        )

    def scan_segments(in_vocab: Column) -> Column:
        def process_segment(state: Column, segment: Column) -> Column:
            def split_by_vocab(bigrams: Column) -> Column:
                return build_run(
                    segment["place"],
                    array_intersect(bigrams, in_vocab),
                    array_except(bigrams, in_vocab),
                )

            def update_state(added: Column) -> Column:
                def record_matches(runs: Column) -> Column:
                    updated = concat(
                        state["found"],
                        F.filter(
                            array(find_matches(runs, segment["place"])), _is_non_empty
                        ),
                    )
                    matches = when(_is_non_empty(added["familiar"]), updated).otherwise(
                        state["found"]
                    )
                    return build_state(F.slice(segment["words"], -1, 1), runs, matches)

                return bind_once(
                    update_runs(
                        state["growing"],
                        added,
                        bind_once(_distinct_bigrams(segment["words"]), split_by_vocab),
                    ),
                    record_matches,
                )

            return bind_once(
                bind_once(
                    bind_once(
                        concat(state["last_word"], segment["words"]), _distinct_bigrams
                    ),
                    split_by_vocab,
                ),
                update_state,
            )

        segments = transform(
            words,
            lambda segment_words, i: struct(
                segment_words.alias("words"), i.alias("place")
            ),
        )
        initial_state = build_state(
            empty_words,
            array().cast(ACTIVE_RUNS_SCHEMA),
            array().cast(f"array<{RUNS_SCHEMA}>"),
        )
        non_empty_segments = F.filter(
            segments, lambda segment: _is_non_empty(segment["words"])
        )
        matched_runs = aggregate(
            non_empty_segments,
            initial_state,
            process_segment,
            lambda state: flatten(state["found"]),
        )
        return when(
            _has_min_bigram_overlap(in_vocab, templates), matched_runs
        ).otherwise(array().cast(RUNS_SCHEMA))

    vocabulary = array_distinct(flatten(templates["bigrams"]))
    return bind_once(
        array_intersect(bind_once(flatten(words), _distinct_bigrams), vocabulary),
        scan_segments,
    )


def _has_min_bigram_overlap(bigrams: Column, templates: Column) -> Column:
    """Check whether a text shares enough bigrams with any template to match. If not, none of its runs can match."""

    def has_enough_overlap(template: Column) -> Column:
        overlap = size(array_intersect(bigrams, template["bigrams"]))
        return (size(bigrams) >= template["fewest"]) & (overlap >= template["fewest"])

    return exists(templates, has_enough_overlap)


def _drop_overlapping_runs(runs: Column) -> Column:
    """Greedily select runs by best score, then earliest end, so part of one licence is never reported as another."""

    def add_sort_key(run: Column) -> Column:
        return struct(-run["dice"], run["last"], -run["first"], run.alias("run"))

    def select_run(selected: Column, run: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            overlaps = (run["first"] <= other["last"]) & (other["first"] <= run["last"])
            encloses = (run["first"] <= other["first"]) & (other["last"] <= run["last"])
            return overlaps & ~(encloses & (run["evidence"] > other["evidence"]))

        return when(exists(selected, conflicts_with), selected).otherwise(
            concat(selected, array(run))
        )

    return aggregate(
        sort_array(transform(runs, add_sort_key))["run"],
        array().cast(RUNS_SCHEMA),
        select_run,
    )


def _is_non_empty(values: Column) -> Column:
    return size(values) > 0


def _extract_words(text: Column) -> Column:
    normalised = replace(
        regexp_replace(lower(text), COPYRIGHT_PATTERN, ""),
        lit("licence"),
        lit("license"),
    )
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    count = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda x, y: concat_ws(" ", x, y),
    )
    return array_distinct(bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> tuple[Column, list[str], int]:
    """Return a constant column of templates with their size bounds, the prefix filter keywords, and the OOV limit.

    Every matching passage contains at least one keyword. The OOV limit is the maximum number of bigrams that a
    matching passage can have outside its template.
    """
    texts_json = json.dumps([text for _, text in templates])
    if len(texts_json) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates go to every task, so they may have {MAX_TEMPLATE_CHARACTERS} characters at most"
        )
    bigrams_col = transform(
        from_json(lit(texts_json), "array<string>"),
        lambda text: bind_once(_extract_words(text), _distinct_bigrams),
    )
    ratio = threshold / (2 - threshold)
    records = []
    keywords = set()
    for (licence, _), bigrams in zip(
        templates, spark.range(0, 1, 1, 1).select(bigrams_col).first()[0], strict=True
    ):
        if not bigrams:
            raise ValueError(f"a template of {licence} has fewer than two words")
        min_size = math.ceil(len(bigrams) * ratio - ROUNDING_TOLERANCE)
        max_size = math.floor(len(bigrams) / ratio + ROUNDING_TOLERANCE)
        records.append(
            {
                "licence": licence,
                "fewest": min_size,
                "most": max_size,
                "bigrams": bigrams,
            }
        )
        # Prefer longer words, which are rarer. After dropping min_size - 1 bigrams, a match must still share one.
        longer_words = sorted(
            (max(bigram.split(), key=len) for bigram in bigrams), key=len
        )
        keywords.update(longer_words[min_size - 1 :])
    max_oov = max(
        (template["most"] - len(template["bigrams"]) for template in records), default=0
    )
    return (
        from_json(lit(json.dumps(records)), TEMPLATES_SCHEMA),
        sorted(keywords),
        max_oov,
    )
