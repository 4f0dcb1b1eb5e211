"""Find licence notices in documents through a positional index of rare words.

Each licence is known by notices with a mandatory key phrase.  Document frequencies of
the notices' words, counted over the whole corpus, show which word of a phrase is the
rarest.  A document's rare words give candidate places by their position in the phrase;
the second rarest word must stand at its own relative position; then the whole phrase is
compared.  The score is the best share of a notice's words found in place.

Everything is a projection per document; only the counts of the notice words (a few
dozen rows) reach the driver.

Defined results for odd rows: a null text has no words and no labels, and its first and
last place are null; repeated rows are scanned alike; an empty table gives an empty
result; extra columns pass through unless they carry the name of a result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence's label, the phrase that must be there, and the sentence around it."""

    label: str
    phrase: str
    notice: str
    base: bool = False


#: Licence phrases and standard notices, lower-cased and without punctuation.
NOTICES = (
    Notice("mit", "mit license", "released under the mit license", base=True),
    Notice("apache", "apache license", "licensed under the apache license version 2 0", base=True),
    Notice("gpl", "general public license", "licensed under the gnu general public license version 3", base=True),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("gpl-3", "general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("gpl-2", "general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("lgpl", "lesser general public license", "the terms of the gnu lesser general public license"),
    Notice("agpl", "affero general public license", "the terms of the gnu affero general public license"),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl", "mozilla public license", "the terms of the mozilla public license version 2 0"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc", "creative commons attribution", "licensed under a creative commons attribution"),
    Notice("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    Notice("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose"),
)


def split_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased."""
    # The Kelvin sign is the one other letter whose lower case is a letter of a-z alone.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\N{KELVIN SIGN}"), F.lit("\N{DEGREE CELSIUS}"))
    return F.array_remove(F.split(F.lower(plain), SEPARATORS), "")


def document_frequencies(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, int]:
    """In how many documents each word of the key phrases occurs."""
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    found = docs.select(F.explode(F.array_intersect(split_words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    return dict.fromkeys(vocabulary, 0) | {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _places(notice: Notice, frequencies: dict[str, int]) -> Column:
    """Start positions of a notice's key phrase, found from its rarest words."""
    phrase = notice.phrase.split()
    rare = sorted(range(len(phrase)), key=lambda k: (frequencies[phrase[k]], k))
    words, hits = F.col("_words"), F.col("_hits")
    starts = F.transform(
        F.filter(hits, lambda h: h["word"] == phrase[rare[0]]), lambda h: h["at"] - rare[0]
    )
    return F.filter(
        starts,
        lambda s: (s >= 0)
        & (F.get(words, s + rare[1]) == phrase[rare[1]])
        & (F.slice(words, s + 1, len(phrase)) == F.array(*map(F.lit, phrase))),
    )


def _score(notice: Notice, places: Column) -> Column:
    """The best share of the notice's words that stand in place around the phrase."""
    whole, phrase = notice.notice.split(), notice.phrase.split()
    lead = next(k for k in range(len(whole)) if whole[k : k + len(phrase)] == phrase)

    def share(start: Column) -> Column:
        hits = F.lit(0)
        for k, word in enumerate(whole):
            at = start + (k - lead)
            there = F.get(F.col("_words"), F.greatest(at, F.lit(0))) == word
            hits = hits + F.when((at >= 0) & there, 1).otherwise(0)
        return hits / len(whole)

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add word count, places of the base phrases, labels and score."""
    frequencies = document_frequencies(docs, notices)
    rarest = sorted({min(n.phrase.split(), key=lambda w: frequencies[w]) for n in notices})
    hits = F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(rarest), F.struct(w.alias("word"), i.alias("at")))),
        lambda h: h.isNotNull(),
    )
    names = [f"_places_{k}" for k in range(len(notices))]
    base = F.flatten(F.array(*[F.col(c) for c, n in zip(names, notices) if n.base]))

    def labels(only_base: bool) -> Column:
        found = [F.when(F.size(c) > 0, F.lit(n.label)) for c, n in zip(names, notices) if n.base or not only_base]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")

    return (
        docs.withColumn("_words", split_words(F.col("text")))
        .withColumn("_hits", hits)
        .withColumns({c: _places(n, frequencies) for c, n in zip(names, notices)})
        .withColumn("_base", base)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "n_base": F.size("_base").cast("long"),
                "first_word": F.array_min("_base").cast("long"),
                "last_word": F.array_max("_base").cast("long"),
                "base_labels": labels(only_base=True),
                "labels": labels(only_base=False),
                "score": F.greatest(*[_score(n, F.col(c)) for c, n in zip(names, notices)]),
            }
        )
        .drop("_words", "_hits", "_base", *names)
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
