"""Text jobs against their SQL statements, on a regular and an irregular copy of the tables."""

import os

import pytest

from sparkfold.plans import text_jobs as tj

from .conftest import data_root
from .oracle import assert_same

CASES = [
    (tj.read_labeled_text_job, tj.READ_LABELED_TEXT_SQL),
    (tj.quarantine_malformed_lines, tj.QUARANTINE_MALFORMED_LINES_SQL),
    (tj.normalize_text_job, tj.NORMALIZE_TEXT_SQL),
    (tj.tokenize_text, tj.TOKENIZE_TEXT_SQL),
    (tj.remove_stop_words, tj.REMOVE_STOP_WORDS_SQL),
    (tj.add_ngrams, tj.ADD_NGRAMS_SQL),
    (tj.word_counts_job, tj.WORD_COUNTS_SQL),
    (tj.build_vocab_job, tj.BUILD_VOCAB_SQL),
    (tj.build_vocab_capped, tj.BUILD_VOCAB_CAPPED_SQL),
    (tj.build_label_index_job, tj.BUILD_LABEL_INDEX_SQL),
    (tj.corpus_stats, tj.CORPUS_STATS_SQL),
    (tj.encode_tokens_job, tj.ENCODE_TOKENS_SQL),
    (tj.encode_tokens_no_unk, tj.ENCODE_TOKENS_NO_UNK_SQL),
    (tj.encode_labels_job, tj.ENCODE_LABELS_SQL),
    (tj.pad_sequences, tj.PAD_SEQUENCES_SQL),
    (tj.sequence_targets, tj.SEQUENCE_TARGETS_SQL),
    (tj.masked_sequences, tj.MASKED_SEQUENCES_SQL),
    (tj.with_row_index_job, tj.WITH_ROW_INDEX_SQL),
    (tj.sequence_length_profile, tj.SEQUENCE_LENGTH_PROFILE_SQL),
    (tj.vocab_coverage, tj.VOCAB_COVERAGE_SQL),
    (tj.save_vocab_roundtrip, tj.SAVE_VOCAB_ROUNDTRIP_SQL),
    (tj.label_variants, tj.LABEL_VARIANTS_SQL),
    (tj.conflicting_text_labels, tj.CONFLICTING_TEXT_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_job_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
