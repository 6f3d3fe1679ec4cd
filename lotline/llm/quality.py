"""Line-level quality filtering using only DataFrame functions, with no shuffle.

Each line is checked against punctuation, navigation and boilerplate rules. Failing lines are removed, and a document
is rejected if it loses too much of its text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lotline.functions.frames import with_costly_columns
from lotline.llm.frames import texts

RULES = ("navigation", "boilerplate", "punctuation")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_CLUTTER = r"[#*$%&|<>!?]"
_MENU_SEPARATOR = r"[|>»›•·]"
_SENTENCE_END = r"[.!?…:](?:[\x20\x09-\x0D\"')\]”’»]|\z)|[。！？।؟]"

# Link captions that make up a whole line, and phrases from notices that sites repeat on every page.
_MENU_CAPTIONS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "read more",
    "share",
    "sign up",
)
_BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents.

    A line is *navigation* if it is a menu caption, or has three or more separated items averaging under
    ``menu_item_chars``. It is *boilerplate* if it duplicates an earlier line, or is at most ``notice_chars`` long and
    contains a boilerplate phrase. It fails on *punctuation* if it has no sentence terminator, or if its count of
    symbols, ``!`` and ``?`` exceeds two plus ``max_clutter`` per character. A document may lose at most
    ``max_lost_share`` of the characters in its lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_clutter: float = 0.08
    menu_item_chars: int = 25
    notice_chars: int = 300
    menu_captions: tuple[str, ...] = _MENU_CAPTIONS
    boilerplate: tuple[str, ...] = _BOILERPLATE


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, filter flags and ``clean_text`` for each input row.

    These metrics cover the full text, with words split on whitespace: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts that are too short
    or too repetitive. ``kept`` also requires ``lost_share`` to be within the limit. ``n_<rule>_lines`` counts each
    removed line under the first rule it fails. Blank lines are dropped without being counted.

    Null or blank texts get 0 for every metric and are rejected. Null IDs and duplicate rows get no special handling.
    """
    text, words, lines, checked_lines = (
        col(name) for name in ("text", "words", "lines", "judged")
    )
    steps = (
        {
            "words": regexp_extract_all(text, lit(_WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
        },
        {
            "hashed": _hash_trigrams(words),
            "judged": transform(
                array_distinct(lines),
                lambda line: struct(
                    line.alias("line"), _first_failed_rule(line, rules).alias("fault")
                ),
            ),
        },
        {
            "suspects": _candidate_repeated_trigrams(words, col("hashed")),
            "passed": F.filter(checked_lines, lambda line: line["fault"].isNull())[
                "line"
            ],
        },
        {"n_repeat_words": _count_repeated_words(col("suspects"))},
    )
    n_dup_lines = size(lines) - size(checked_lines)
    failure_counts = {
        rule: size(F.filter(checked_lines, lambda line: line["fault"] == rule))
        for rule in RULES
    }
    failure_counts["boilerplate"] += n_dup_lines
    lost_share = zeroifnull(
        try_divide(
            _total_chars(lines) - _total_chars(col("passed")), _total_chars(lines)
        )
    )
    n_words = size(words).cast("long")
    n_repeat_words = col("n_repeat_words").cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return reduce(with_costly_columns, steps, texts(docs)).select(
        "doc_id",
        n_words.alias("n_words"),
        _total_chars(words).alias("word_chars"),
        regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *(
            count.cast("long").alias(f"n_{rule}_lines")
            for rule, count in failure_counts.items()
        ),
        lost_share.alias("lost_share"),
        array_join("passed", "\n").alias("clean_text"),
    )


def _total_chars(strings: Column) -> Column:
    return F.length(array_join(strings, "")).cast("long")


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    length = F.length(line)
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR))
    is_short = length <= rules.notice_chars

    def contains_boilerplate(lowercased: Column) -> Column:
        return reduce(
            or_,
            (lowercased.contains(phrase) for phrase in rules.boilerplate),
            lit(False),
        )

    is_menu = (n_separators >= 2) & (
        length < rules.menu_item_chars * (n_separators + 1)
    )
    has_excess_symbols = (
        regexp_count(line, lit(_CLUTTER)) > 2 + rules.max_clutter * length
    )
    caption = btrim(line, lit(" \t\r"))
    max_caption_length = max(map(len, rules.menu_captions), default=0)
    is_caption = (F.length(caption) <= max_caption_length) & lower(caption).isin(
        *rules.menu_captions
    )
    return (
        when(is_menu | is_caption, "navigation")
        .when(
            is_short & exists(array(lower(line)), contains_boilerplate), "boilerplate"
        )
        .when(~line.rlike(_SENTENCE_END) | has_excess_symbols, "punctuation")
    )


def _trigram_at(words: Column, position: Column) -> list[Column]:
    return [words[position + offset] for offset in range(3)]


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return (key(get(sorted_array, index - 1)) == key(element)) | (
            key(get(sorted_array, index + 1)) == key(element)
        )

    return F.filter(sorted_array, is_duplicate)


def _hash_trigrams(words: Column) -> Column:
    """Encode trigrams as sorted longs (hash in the high bits, position in the low). Longs sort far faster than words."""

    def encode_trigram(_: Column, position: Column) -> Column:
        return shiftleft(xxhash64(*_trigram_at(words, position)), 32).bitwiseOR(
            position
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram)
    )


def _candidate_repeated_trigrams(words: Column, hashed: Column) -> Column:
    """Return the trigrams with duplicate hashes, sorted by text so that hash collisions are not counted as repeats."""
    positions = transform(
        _adjacent_duplicates(hashed, lambda encoded: shiftright(encoded, 32)),
        lambda encoded: encoded.bitwiseAND(2**31 - 1),
    )

    def to_trigram_struct(position: Column) -> Column:
        return struct(
            concat_ws(" ", *_trigram_at(words, position)).alias("words"),
            position.alias("place"),
        )

    return sort_array(transform(positions, to_trigram_struct))


def _count_repeated_words(candidates: Column) -> Column:
    repeats = _adjacent_duplicates(candidates, lambda trigram: trigram["words"])
    word_positions = transform(
        repeats, lambda trigram: sequence(trigram["place"], trigram["place"] + 2)
    )
    return size(array_distinct(flatten(word_positions)))
