import re

from sparkfold.llm import license_scan

SCHEMA = "doc_id long, text string, labels string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices and texts made up for the test.
TEXTS = [
    None,
    "",
    "MIT License, mit-license; the MIT\n\nLICENSE mit",
    "Licensed under the Apache License, Version 2.0.",
    "license mit license apache license general public license",
    "This work is licensed under the GNU General Public License, version 3.",
    "public license general license Émit license miİt license",
    "Licensed under CC BY-NC 4.0.",
    "word " * 50_000 + "released under the MIT License",
]


def test_places_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (k, label)
            for phrase, label in BASE.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        row = got[i]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places)), text
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert got[7].labels == "cc-by-nc" and got[7].score == 1
    assert got[3].labels == "apache,apache-2" and got[3].score == 1
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
