"""Example preparation and IDX import jobs against their SQL statements."""

import os

import pytest

from sparkfold.plans import example_jobs as ej

from .conftest import data_root
from .oracle import assert_same

CASES = [
    (ej.make_image_examples_job, ej.MAKE_IMAGE_EXAMPLES_SQL),
    (ej.class_balance_by_split, ej.CLASS_BALANCE_BY_SPLIT_SQL),
    (ej.make_vector_examples_job, ej.MAKE_VECTOR_EXAMPLES_SQL),
    (ej.train_test_split_job, ej.TRAIN_TEST_SPLIT_SQL),
    (ej.assign_batches_job, ej.ASSIGN_BATCHES_SQL),
    (ej.write_examples, ej.WRITE_EXAMPLES_SQL),
    (ej.read_examples_split, ej.READ_EXAMPLES_SPLIT_SQL),
    (ej.validate_idx_files, ej.VALIDATE_IDX_FILES_SQL),
    (ej.read_idx_images, ej.READ_IDX_IMAGES_SQL),
    (ej.digit_export_job, ej.DIGIT_EXPORT_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_example_job_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
