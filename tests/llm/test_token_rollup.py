import random
from collections import Counter

from sparkfold.llm import byte_bpe, token_rollup
from sparkfold.session import job_folder

SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def test_totals_follow_inserts_deletes_and_revisions(spark):
    rng = random.Random(2)
    rollup = token_rollup.TokenRollup(spark, job_folder(spark, "rollup-test"))
    assert rollup.totals().count() == 0
    current = {}
    for batch in range(4):
        gone = {d: current.pop(d) for d in rng.sample(sorted(current), len(current) // 3)}
        new = {
            d: (d, rng.choice(["a", "b", None]), rng.choice(["en", None]), "v1", rng.choice([None, 5, 70]))
            for d in [*range(batch * 40, batch * 40 + 40), *list(gone)[:5]]
        }
        current |= new
        changes = token_rollup.deltas(
            spark.createDataFrame([*new.values(), *new.values()], SCHEMA), spark.createDataFrame(list(gone.values()), SCHEMA)
        )
        assert rollup.commit(f"day-{batch}", changes)
        assert not rollup.commit(f"day-{batch}", changes)
    documents, tokens = Counter(), Counter()
    for _, source, lang, version, n in current.values():
        documents[source, lang, version] += 1
        tokens[source, lang, version] += n or 0
    got = {tuple(r[:3]): tuple(r[3:]) for r in rollup.totals().collect()}
    assert got == {g: (documents[g], tokens[g]) for g in documents}


def test_counts_of_texts(spark):
    docs = spark.createDataFrame([(1, "a", "en", "a b"), (2, None, None, None)], "doc_id long, source string, lang string, text string")
    counts = token_rollup.count_tokens(docs, byte_bpe.default_tokenizer(), "v1")
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == {1: 2, 2: 0}
