import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from sparkfold.llm import chat_format as chat

SCHEMA = "conv_id long, turn int, role string, text string, piece string"


def test_markers_name_the_speakers(spark):
    # Transcripts made up for the test.
    log = "System: be brief\nUser: what is 2 + 2?\n### Assistant\nIt is\n4.\nHuman: thanks\n<|assistant|>You are welcome."
    rows = [(1, 0, None, log, "x"), (None, None, None, None, None), (2, 5, "narrator", "", "x"), (1, 0, None, log, "x")]
    pieces = chat.cut_pieces(spark.createDataFrame(rows, SCHEMA))
    got = chat.recover_roles(pieces, chat.learn_roles(pieces)).where("conv_id = 1").orderBy("piece").collect()
    assert [r.role for r in got][::2] == ["system", "user", "assistant", "user", "assistant"]
    assert [r.content for r in got][::2] == ["be brief", "what is 2 + 2?", "It is\n4.", "thanks", "You are welcome."]
    empty = chat.cut_pieces(spark.createDataFrame([], SCHEMA))
    assert chat.recover_roles(empty, chat.learn_roles(empty)).count() == 0


def test_held_out_roles_and_chunks(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet"))
    pieces = chat.cut_pieces(table)
    model = chat.learn_roles(pieces.where("conv_id % 2 = 0"))
    held_out = pieces.where("conv_id % 2 = 1")
    roles = chat.recover_roles(held_out, model).cache()
    right = roles.agg(F.avg((F.col("role") == F.col("given_role")).cast("double"))).first()[0]
    assert roles.count() == held_out.count() and right > 0.9
    chunked = chat.recover_roles(held_out, model, chunk_turns=2)
    assert sorted(map(str, chunked.collect())) == sorted(map(str, roles.collect()))


def test_chunks_are_bounded_whatever_the_turns(spark):
    class Bounded(chat.RoleModel):
        def scores(self, features):
            assert len(features) <= 16
            return chat.RoleModel.scores(self, features)

    # Made-up turns without a conversation or a number, half of them equal, and a long conversation that repeats one number.
    texts = ["Same?" if i % 2 else f"User: {'word ' * (i % 40)}" for i in range(300)]
    rows = [(c, t, None, text, "x") for c, t in ((None, None), (7, 3)) for text in texts]
    pieces = chat.cut_pieces(spark.createDataFrame(rows, SCHEMA).repartition(5))
    counts = ({"user": 5}, {("user", "assistant"): 9, ("assistant", "user"): 7}, {("question", "user", "true"): 3})
    got = chat.recover_roles(pieces, Bounded(*counts), chunk_turns=16).collect()
    model = chat.RoleModel(*counts)
    for conv in (None, 7):
        whole = sorted((r.asDict() for r in pieces.collect() if r.conv_id == conv), key=lambda r: (r["content"], r["marker"]))
        want = [(r["content"], chat.ROLES[k]) for r, k in zip(whole, model.decode(model.scores(whole)))]
        assert sorted((r.content, r.role) for r in got if r.conv_id == conv) == sorted(want)


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    model = chat.RoleModel({"user": 5}, {("user", "assistant"): 9, ("assistant", "user"): 7}, {})
    for _ in range(20):
        scores = rng.normal(size=(6, 3))

        def total(path):
            return model.start[path[0]] + sum(scores[i, r] for i, r in enumerate(path)) + sum(
                model.steps[a, b] for a, b in zip(path, path[1:])
            )

        best = max(itertools.product(range(3), repeat=6), key=total)
        assert tuple(model.decode(scores)) == best
        ends = model.chain([model.transfer(scores[:2]), model.transfer(scores[2:5]), model.transfer(scores[5:])])
        assert ends == [(best[0], best[1]), (best[2], best[4]), (best[5], best[5])]
