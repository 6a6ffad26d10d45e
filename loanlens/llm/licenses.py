"""Licence statements in documents, found by ordered signatures and resolved where they overlap."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.license_rules import Rule, rules
from loanlens.llm.text_columns import count_words, let, split_words

# Runs of letters and digits, and of all characters beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Texts without any of these hold none of the standard signatures.
TRIGGERS = (
    r"licen[cs]|copyright|gpl|cc0|\bcc\W|bsd|rights|public|confidential|permission|redistribut|software|charge|version"
    r"|commons|attribution|mulan|fuck|perl|copied|unauthorized"
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = "struct<first:int,label:string>"
_SIGNATURE = "struct<keyword:string,pattern:string,rank:int,label:string,certainty:double>"
_HIT = "struct<first:int,words:int,rank:int,label:string,certainty:double>"


def _telling_words(texts: Iterable[str]) -> str:
    """An expression for the longest word of each text."""
    return "|".join(sorted({max(text.split(), key=len) for text in texts}))


def _on_numbered_words(pattern: str) -> str:
    """The expression for text in which ``#`` and its number stand before every word."""
    numbered = re.sub(r" (\??)", lambda m: r"(?: #\d+ )?" if m[1] else r" #\d+ ", pattern)
    return rf"#\d+ (?:{numbered})(?= )"


def _number_words(words: Column) -> Column:
    return F.concat(F.array_join(F.transform(words, lambda w, i: F.concat(F.lit("#"), i.cast("string"), F.lit(" "), w)), " "), F.lit(" "))


def _first_word(match: Column) -> Column:
    return F.regexp_extract(match, r"^#(\d+)", 1).cast("int")


def find_statements(words: Column, signatures: list[Rule]) -> Column:
    """Matches of all signatures in an array of words, without those that lie within another.

    Of matches on the same words, the earliest signature's stays.
    """
    table = F.array(
        *[
            F.struct(
                F.lit(r.keyword).alias("keyword"),
                F.lit(_on_numbered_words(r.pattern)).alias("pattern"),
                F.lit(i).alias("rank"),
                F.lit(r.label).alias("label"),
                F.lit(float(r.certainty)).alias("certainty"),
            )
            for i, r in enumerate(signatures)
        ]
    ).cast(f"array<{_SIGNATURE}>")

    def hits(numbered: Column) -> Column:
        def of_rule(r: Column) -> Column:
            return F.transform(
                F.regexp_extract_all(numbered, r["pattern"], F.lit(0)),
                lambda m: F.struct(
                    _first_word(m).alias("first"),
                    F.length(F.regexp_replace(m, "[^#]+", "")).alias("words"),
                    r["rank"].alias("rank"),
                    r["label"].alias("label"),
                    r["certainty"].alias("certainty"),
                ),
            )

        plain = F.array_join(words, " ")
        present = let(plain, lambda text: F.filter(table, lambda r: F.contains(text, r["keyword"])))
        return F.flatten(F.transform(present, of_rule))

    def outermost(found: Column) -> Column:
        # Sorted by first word, then longest, then signature: a match lies within an earlier one if it ends no later.
        keys = F.sort_array(F.transform(found, lambda h: F.struct(h["first"], (-h["words"]).alias("longest"), h["rank"], h["label"], h["certainty"])))
        start = F.struct(F.lit(-1).alias("end"), F.array().cast(f"array<{_HIT}>").alias("kept"))

        def step(state: Column, h: Column) -> Column:
            end = h["first"] - h["longest"]
            hit = F.struct(h["first"], (-h["longest"]).alias("words"), h["rank"], h["label"], h["certainty"]).cast(_HIT)
            return F.when(end <= state["end"], state).otherwise(F.struct(end.alias("end"), F.array_append(state["kept"], hit).alias("kept")))

        return F.aggregate(keys, start, step, lambda state: state["kept"])

    return let(let(_number_words(words), hits), outermost)


def license_statements(
    docs: DataFrame, phrases: dict[str, str], signatures: list[Rule] | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licence statements of every document.

    ``phrases`` maps plain phrases to labels; every place where a phrase's words
    stand one after the other is in ``places`` (first, label).  ``statements``
    holds the matches of the signatures: first word, number of words, rank of the
    signature, label and certainty.  Also returned: doc_id and n_words.  Words
    are runs of letters and digits in lower case, counted from 0.  NULL and empty
    texts have no words and no statements; repeated rows repeat; NULL ids stay.
    """
    triggers = [TRIGGERS if signatures is None else _telling_words(r.keyword for r in signatures), _telling_words(phrases)]
    signatures = rules() if signatures is None else signatures
    text_column = F.col(text).cast("string")
    narrow = docs.select(F.col(doc_id).alias("doc_id"), text_column.alias("text"))

    def places(numbered: Column) -> Column:
        def of_phrase(phrase: str, label: str) -> Column:
            matches = F.regexp_extract_all(numbered, F.lit(_on_numbered_words(phrase)), F.lit(0))
            return F.transform(matches, lambda m: F.struct(_first_word(m).alias("first"), F.lit(label).alias("label")))

        return F.concat(F.array().cast(f"array<{_PLACE}>"), *[of_phrase(phrase, label) for phrase, label in phrases.items()])

    def look(words: Column) -> Column:
        return F.struct(let(_number_words(words), places).alias("places"), find_statements(words, signatures).alias("statements"))

    words = split_words(F.translate(F.col("text"), _UPPER, _LOWER), LICENSE_WORD)
    found = F.when(F.col("text").rlike("(?i)" + "|".join(filter(None, triggers))), let(words, look))
    return narrow.select("doc_id", count_words(F.col("text"), LICENSE_WORD).alias("n_words"), found.alias("found")).select(
        "doc_id",
        "n_words",
        F.coalesce("found.places", F.array().cast(f"array<{_PLACE}>")).alias("places"),
        F.coalesce("found.statements", F.array().cast(f"array<{_HIT}>")).alias("statements"),
    )
