"""Shuffle-free license detection using the Dice coefficient of word bigrams and built-in Spark functions."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from claimstrata.llm.frames import (
    ROW,
    array_literal,
    literal_rows,
    unwrap_rows,
    wrap_rows,
)
from claimstrata.llm.license_templates import standard_templates

# Limit on the total size of template files, because templates are embedded in the query as literals.
MAX_TEMPLATE_BYTES = 2**20

_WORD = r"[\p{L}\p{N}]+"
_COPYRIGHT_STATEMENT = r"(?:copyright|©)[ (c)©]{0,8}\d{4}[^.\n]*"
_SENTENCE_END = r"[.!?](?![\p{L}\p{N}])|[|·•。！？]"

# Bigram hashes built from the word hashes in `words`, indexed by the position of each bigram's first word.
_BIGRAMS = """zip_with(
    slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, size(words)),
    (word, next) -> shiftleft(word, 1) ^ next)"""

_TEMPLATE = "struct<number: int, bigrams: array<long>, fewest: int, most: int>"


def read_templates(
    spark: SparkSession, folder: str, max_bytes: int = MAX_TEMPLATE_BYTES
) -> list[tuple[str, str]]:
    """Read one template per file in `folder`. The license name is the file name without `.txt` or `.md`.

    Raises:
        ValueError: The total file size exceeds `max_bytes`.
    """
    files_df = spark.read.load(folder, "binaryFile")
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    if total_bytes > max_bytes:
        raise ValueError(
            f"The templates in {folder} take {total_bytes:,} bytes, and one scan may have {max_bytes:,}."
        )
    name = regexp_replace(substring_index("path", "/", -1), r"\.(txt|md)$", "")
    return sorted(
        map(
            tuple,
            files_df.select(
                name, make_valid_utf8(col("content").cast("string"))
            ).collect(),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add `license`, `dice` and `matches` to every row without a shuffle, replacing columns of the same name.

    The full text is compared with the templates first. If none matches, every run of consecutive sentences is
    compared, within a line or across lines and paragraphs, and the most similar of any overlapping runs is kept.
    A sentence ends at terminal punctuation, a pipe, a bullet or a line break. This detects both standalone license
    files and licenses or notices embedded in long documents. Case, punctuation, the spelling "licence" and dated
    copyright statements are ignored. A passage matches its most similar template if the Dice coefficient of their
    distinct word bigrams is at least `min_dice`. Ties are broken alphabetically by license, then by shortest run.

    `matches` holds the `license`, `dice`, `first_line` and `last_line` of each match, by descending similarity.
    `license` and `dice` come from the best match, or are null if there is none. Null or empty texts and templates
    with fewer than two words never match.

    Args:
        templates: (license name, template text) pairs; a license may have several. Defaults to `standard_templates()`.
    """
    templates = sorted(standard_templates() if templates is None else templates)
    if not templates or not 0 < min_dice <= 1:
        raise ValueError(
            "Give at least one licence template, and a min_dice above 0 and at most 1."
        )
    names = array_literal([name for name, _ in templates], "string")
    steps = _matching_steps(
        _template_bigrams(docs.sparkSession, templates), float(min_dice)
    )

    def format_match(match: Column) -> Column:
        line_cols = [match[name].alias(name) for name in ("first_line", "last_line")]
        return struct(
            names[match["template"]].alias("license"),
            (-match["minus_dice"]).alias("dice"),
            *line_cols,
        )

    scan_df = wrap_rows(docs, sentences=_evaluate_once(_sentences(col(text))))
    for name, sql in steps.items():
        scan_df = scan_df.withColumn(name, _evaluate_once(expr(sql)))
    scan_df = scan_df.select(
        ROW,
        _evaluate_once(transform(sort_array("found"), format_match)).alias("matches"),
    )
    scan_df = scan_df.withColumns(
        {name: get("matches", 0)[name] for name in ("license", "dice")}
    )
    return unwrap_rows(scan_df, "license", "dice", "matches")


def _sentences(text: Column) -> Column:
    """Normalize the text and split it into sentence structs of `line` and hashed `words`, at least one per line."""
    normalized = replace(lower(coalesce(text, lit(""))), lit("licence"), lit("license"))
    lines = split(regexp_replace(normalized, _COPYRIGHT_STATEMENT, ""), "\n")

    def split_line(line: Column, line_index: Column) -> Column:
        def tokenize_sentence(sentence: Column) -> Column:
            word_hashes = transform(
                regexp_extract_all(sentence, lit(_WORD), 0), lambda word: xxhash64(word)
            )
            return struct((line_index + 1).alias("line"), word_hashes.alias("words"))

        return transform(split(line, _SENTENCE_END), tokenize_sentence)

    return flatten(transform(lines, split_line))


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[list[int]]:
    """Compute each template's distinct bigrams with the same expressions used for documents."""
    templates_df = literal_rows(spark, [text for _, text in templates], "string")
    words_df = templates_df.select(
        "number", flatten(_sentences(col("value"))["words"]).alias("words")
    )
    return [
        bigrams
        for _, bigrams in sorted(
            words_df.selectExpr("number", f"array_distinct({_BIGRAMS})").collect()
        )
    ]


def _matching_steps(
    template_bigrams: list[list[int]], min_dice: float
) -> dict[str, str]:
    """Build the SQL column expressions that derive the `found` matches from `sentences`, in dependency order.

    A matching passage shares at least `fewest` distinct bigrams with the template and has at most `most` in total.
    Applying the lower bound to the full text prunes most texts early, and most templates for the remaining texts.
    """
    vocab = (
        ", ".join(
            sorted({f"{bigram}L" for bigrams in template_bigrams for bigram in bigrams})
        )
        or "NULL"
    )
    template_specs = [
        {
            "number": index,
            "bigrams": bigrams,
            "fewest": next(
                overlap
                for overlap in range(1, size + 1)
                if 2 * overlap / (overlap + size) >= min_dice
            ),
            "most": math.ceil(min(size * (2 / min_dice - 1), 2**28)),
        }
        for index, bigrams in enumerate(template_bigrams)
        if (size := len(bigrams))
    ]
    doc_score = _match_score_sql(
        "0", "size(words) - 1", "1", "element_at(sentences, -1).line"
    )
    best_match = _let(
        {"own": "array_distinct(bigrams)"},
        f"array_min(transform(candidates, template -> {doc_score}))",
    )
    return {
        "words": "flatten(sentences.words)",
        "bigrams": _BIGRAMS,
        "known_places": f"array_compact(transform(bigrams, (bigram, place) -> IF(bigram IN ({vocab}), place, NULL)))",
        "known": "array_distinct(transform(known_places, place -> bigrams[place]))",
        "candidates": f"""filter(from_json('{json.dumps(template_specs)}', 'array<{_TEMPLATE}>'), template ->
            size(known) >= template.fewest AND size(array_intersect(template.bigrams, known)) >= template.fewest)""",
        "whole": f"IF(size(candidates) > 0, {best_match}, NULL)",
        "worded": f"IF(-whole.minus_dice < {min_dice}d, filter(sentences, one -> size(one.words) > 0), array())",
        "sentence_of": "flatten(transform(worded, (one, n) -> array_repeat(n, size(one.words))))",
        "starts": "array_compact(transform(sentence_of, (own, n) -> IF(own = get(sentence_of, n - 1), NULL, n)))",
        "passages": f"""IF(-whole.minus_dice >= {min_dice}d, array(whole),
            flatten(transform(candidates, template -> {_matching_runs(min_dice)})))""",
        **_disjoint_passages(),
    }


def _matching_runs(min_dice: float) -> str:
    """Build SQL that finds the runs of consecutive sentences matching `template`.

    A hit is a position whose bigram occurs in the template. A run's score cannot decrease when it drops the
    sentences after its last hit, or those before the first hit whose bigram it does not repeat. Only runs from one
    hit to a later hit are therefore scored, and only until the first hit's bigram recurs. The number of candidate
    runs is linear in the text length.
    """

    def build_distinct_bigrams_sql(stop: str) -> str:
        return f"array_distinct(transform(sequence(first_word, {stop} - 1), place -> bigrams[place]))"

    # Pack each run's first and last sentence indices into one long so Spark can deduplicate runs by hashing.
    runs_from_hit = _let(
        {
            "soonest": "hit.number + template.fewest - 1",
            "again": "IF(get(alike, rank + 1).bigram = hit.bigram, get(alike, rank + 1).number, size(hits))",
        },
        """IF(soonest >= again, array(), array_distinct(transform(sequence(soonest, again - 1),
            later -> bigint(sentence_of[hits[hit.number]]) * size(worded) + sentence_of[hits[later] + 1])))""",
    )
    run_score = _let(
        {
            "opening": "int(run div size(worded))",
            "closing": "int(run % size(worded))",
            "first_word": "starts[opening]",
            "last_word": "starts[closing] + size(worded[closing].words) - 1",
            "early": build_distinct_bigrams_sql(
                "least(last_word, first_word + 2 * template.most)"
            ),
            "own": f"IF(size(early) > template.most, NULL, {build_distinct_bigrams_sql('last_word')})",
        },
        f"IF(own IS NULL, NULL, {_match_score_sql('first_word', 'last_word', 'worded[opening].line', 'worded[closing].line')})",
    )
    return _let(
        {
            "hits": "filter(known_places, place -> array_contains(template.bigrams, bigrams[place]))",
            "alike": "sort_array(transform(hits, (place, n) -> named_struct('bigram', bigrams[place], 'number', n)))",
            "runs": f"array_distinct(flatten(transform(alike, (hit, rank) -> {runs_from_hit})))",
        },
        f"filter(transform(runs, run -> {run_score}), run -> -run.minus_dice >= {min_dice}d)",
    )


def _match_score_sql(
    first_word: str, last_word: str, first_line: str, last_line: str
) -> str:
    """Build SQL that scores a passage's distinct bigrams (`own`) against `template`. Better matches sort first."""
    return f"""named_struct(
        'minus_dice', -2 * size(array_intersect(own, template.bigrams)) / (size(own) + size(template.bigrams)),
        'template', template.number, 'span', {last_word} - {first_word}, 'first_word', {first_word},
        'last_word', {last_word}, 'first_line', {first_line}, 'last_line', {last_line})"""


def _disjoint_passages() -> dict[str, str]:
    """Build SQL steps that greedily select non-overlapping `passages`, best first, within each overlapping group."""
    greedy_selection = _let(
        {
            "chain": "sort_array(transform(sequence(coalesce(get(ends, n - 1) + 1, 0), stop), i -> placed[i].run))"
        },
        """aggregate(chain, slice(chain, 1, 0), (taken, run) -> IF(
            exists(taken, other -> other.first_word <= run.last_word AND run.first_word <= other.last_word),
            taken, concat(taken, array(run))))""",
    )
    return {
        "placed": "sort_array(transform(passages, run -> named_struct('place', run.first_word, 'run', run)))",
        "last_words": "sort_array(transform(placed, one -> one.run.last_word))",
        "ends": "array_compact(transform(last_words, (word, n) -> IF(get(placed, n + 1).place <= word, NULL, n)))",
        "found": f"flatten(transform(ends, (stop, n) -> {greedy_selection}))",
    }


def _let(bindings: dict[str, str], body: str) -> str:
    """Build a SQL let expression: each binding is evaluated once and is in scope for later bindings and `body`."""
    for name, sql in reversed(bindings.items()):
        body = f"transform(array({sql}), {name} -> {body})[0]"
    return body


def _evaluate_once(column: Column) -> Column:
    """Wrap the column in a generator so Spark cannot inline its expression at every reference."""
    return explode(array(column))
