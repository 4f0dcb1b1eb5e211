"""Jobs that prepare image and vector examples: validation, splits, batches, storage and IDX import.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the ``*_SQL``
constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batching import assign_batches, train_test_split
from ..operators.examples import class_balance, make_image_examples, make_vector_examples
from ..session import job_folder
from ..sources.examples import read_examples
from ..sources.examples import write_examples as store_examples
from ..sources.idx import decode_images, split_of, validate_files
from ..sources.tables import read_table, read_versioned, write_versioned


def image_examples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid image examples; invalid rows are written to a quarantine table when ``out_dir`` is given."""
    valid, rejected = make_image_examples(read_table(spark, tables_dir, "image_examples"))
    if out_dir:
        write_versioned(rejected, f"{out_dir}/quarantine")
    return valid


def make_image_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_examples(spark, tables_dir, job_folder(spark, "image_examples"))


VALID_IMAGES_CTE = """images AS (
  SELECT example_id, any_value(features) AS features, any_value(label_id) AS label_id,
         any_value(split) AS split
  FROM image_examples GROUP BY example_id
), valid_images AS (
  SELECT * FROM images
  WHERE features IS NOT NULL AND len(features) = 784
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
    AND list_bool_and(list_transform(features, lambda x: x >= 0 AND x <= 1))
    AND label_id BETWEEN 0 AND 9 AND split IN ('train', 'test')
)"""

MAKE_IMAGE_EXAMPLES_SQL = f"""WITH {VALID_IMAGES_CTE}
SELECT example_id, features, label_id, split, [28, 28, 1]::INTEGER[] AS shape FROM valid_images"""


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_balance(image_examples(spark, tables_dir))


CLASS_BALANCE_BY_SPLIT_SQL = f"""WITH {VALID_IMAGES_CTE}
SELECT split, label_id, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM valid_images GROUP BY split, label_id"""


def make_vector_examples_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    examples, rejected = make_vector_examples(read_table(spark, tables_dir, "vector_examples"))
    write_versioned(rejected, f"{out_dir or job_folder(spark, 'vector_examples')}/quarantine")
    return examples


VECTORS_CTE = """vectors AS (
  SELECT id, any_value(features) AS features, any_value(target) AS target
  FROM vector_examples GROUP BY id
), valid_vectors AS (
  SELECT * FROM vectors
  WHERE features IS NOT NULL AND len(features) = 8
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
), vector_train AS (
  SELECT * FROM valid_vectors
  WHERE target IS NOT NULL AND len(target) = 1
    AND list_bool_and(list_transform(target, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
)"""

MAKE_VECTOR_EXAMPLES_SQL = f"WITH {VECTORS_CTE} SELECT id, features, target FROM vector_train"


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = read_table(spark, tables_dir, "vector_examples").select("id").distinct()
    return train_test_split(ids, "id", 0.2, 42)


HASH_SQL = "('0x' || substr(md5({text}), 1, 8))::BIGINT"

TRAIN_TEST_SPLIT_SQL = f"""SELECT id,
  CASE WHEN {HASH_SQL.format(text="'42:split:' || id::VARCHAR")} < 0.2 * 4294967296 THEN 'test' ELSE 'train' END
    AS split
FROM (SELECT DISTINCT id FROM vector_examples)"""


def assign_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = image_examples(spark, tables_dir).filter(F.col("split") == "train").select("example_id")
    return assign_batches(train, "example_id", batch_size=64, workers=4, averaging_frequency=5, seed=12345).select(
        "example_id", "worker", "step", "round"
    )


ASSIGN_BATCHES_SQL = f"""WITH {VALID_IMAGES_CTE}, h AS (
  SELECT example_id, {HASH_SQL.format(text="'12345:0:' || example_id::VARCHAR")} AS h FROM valid_images
  WHERE split = 'train'
), ranked AS (
  SELECT example_id, (h % 4)::INTEGER AS worker,
         row_number() OVER (PARTITION BY h % 4 ORDER BY h, example_id) - 1 AS rank
  FROM h
)
SELECT example_id, worker, (rank // 64)::INTEGER AS step, (rank // 64 // 5)::INTEGER AS round FROM ranked"""


def write_examples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every distinct example partitioned by split and read the stored table back."""
    examples = read_table(spark, tables_dir, "image_examples").dropDuplicates(["example_id"])
    target = f"{out_dir or job_folder(spark, 'examples')}/examples"
    store_examples(examples.select("example_id", "features", "label_id", "split"), target)
    return read_examples(spark, target).select("example_id", "features", "label_id", "split")


WRITE_EXAMPLES_SQL = """SELECT example_id, any_value(features) AS features, any_value(label_id) AS label_id,
       any_value(split) AS split
FROM image_examples GROUP BY example_id"""


def read_examples_split(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    folder = job_folder(spark, "examples")
    write_examples(spark, tables_dir, folder)
    return read_examples(spark, f"{folder}/examples", split).select("example_id", "features", "label_id")


READ_EXAMPLES_SPLIT_SQL = """SELECT example_id, any_value(features) AS features, any_value(label_id) AS label_id
FROM image_examples WHERE split = 'test' GROUP BY example_id"""


def validate_idx_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_files(read_table(spark, tables_dir, "idx_files"))


IDX_CTE = """hx AS (
  SELECT path, content, octet_length(content) AS nbytes, hex(content) AS h FROM idx_files
), hdr AS (
  SELECT path, content, nbytes, h,
         CASE WHEN nbytes >= 4 THEN ('0x' || substr(h, 1, 8))::BIGINT END AS magic,
         CASE WHEN nbytes >= 8 THEN ('0x' || substr(h, 9, 8))::BIGINT END AS cnt,
         CASE WHEN nbytes >= 12 THEN ('0x' || substr(h, 17, 8))::BIGINT END AS d1,
         CASE WHEN nbytes >= 16 THEN ('0x' || substr(h, 25, 8))::BIGINT END AS d2
  FROM hx
), files AS (
  SELECT path, h, nbytes,
         CASE WHEN path LIKE '%-images.idx3-ubyte' AND magic = 2051 AND d1 = 28 AND d2 = 28 THEN 'images'
              WHEN path LIKE '%-labels.idx1-ubyte' AND magic = 2049 THEN 'labels' ELSE 'other' END AS kind,
         cnt
  FROM hdr
), classified AS (
  SELECT path, h, kind,
         CASE WHEN kind = 'images' THEN substr(path, 1, length(path) - 18)
              WHEN kind = 'labels' THEN substr(path, 1, length(path) - 18) END AS source,
         CASE WHEN kind <> 'other' THEN cnt::INTEGER END AS declared_count,
         CASE WHEN kind = 'images' THEN least(greatest(nbytes - 16, 0) // 784, cnt)::INTEGER
              WHEN kind = 'labels' THEN least(greatest(nbytes - 8, 0), cnt)::INTEGER END AS complete_count
  FROM files
)"""

VALIDATE_IDX_FILES_SQL = f"""WITH {IDX_CTE}
SELECT c.path, c.kind, c.source, c.declared_count, c.complete_count,
       CASE WHEN c.kind = 'other' THEN 'not_idx'
            WHEN c.complete_count < c.declared_count THEN 'truncated'
            WHEN p.path IS NULL THEN 'unpaired'
            WHEN p.declared_count <> c.declared_count THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM classified c
LEFT JOIN classified p ON p.source = c.source AND c.kind <> 'other'
     AND p.kind = CASE WHEN c.kind = 'images' THEN 'labels' ELSE 'images' END"""


def read_idx_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_images(read_table(spark, tables_dir, "idx_files"), require_label=True)


DECODED_CTE = f"""{IDX_CTE}, img AS (
  SELECT source, h, unnest(range(0, complete_count)) AS position FROM classified WHERE kind = 'images'
), lab AS (
  SELECT source, h AS lh, complete_count AS lc FROM classified WHERE kind = 'labels'
), one AS (
  SELECT source, position, substr(h, 33 + 2 * position * 784, 1568) AS px FROM img
), decoded AS (
  SELECT one.source, one.position::INTEGER AS position,
         CASE WHEN one.position < lab.lc THEN ('0x' || substr(lab.lh, 17 + 2 * one.position, 2))::INTEGER END
           AS label_id,
         list_transform(range(0, 784),
           lambda j: (('0x' || substr(one.px, 1 + 2 * j, 2))::INTEGER::FLOAT / 255::FLOAT)) AS features
  FROM one LEFT JOIN lab ON lab.source = one.source
)"""

READ_IDX_IMAGES_SQL = f"""WITH {DECODED_CTE}
SELECT source, position, label_id, features FROM decoded WHERE label_id IS NOT NULL"""


def digit_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw image files into labelled examples stored by split; list rejected files.

    Images keep a null label when their label file is missing or short.
    The result is the stored table read back.
    """
    files = read_table(spark, tables_dir, "idx_files")
    folder = out_dir or job_folder(spark, "digit_export")
    checks = validate_files(files)
    write_versioned(checks.filter(F.col("status") != "ok"), f"{folder}/rejected_files")
    decoded = decode_images(files, require_label=False).withColumn("split", split_of(F.col("source")))
    target = f"{folder}/examples"
    write_versioned(decoded.select("source", "position", "split", "label_id", "features"), target, ["split"])
    return read_versioned(spark, target).select("source", "position", "split", "label_id", "features")


DIGIT_EXPORT_JOB_SQL = f"""WITH {DECODED_CTE}
SELECT source, position,
       CASE WHEN regexp_extract(source, '[^/]*$') LIKE 'train-%' THEN 'train'
            WHEN regexp_extract(source, '[^/]*$') LIKE 'test-%' THEN 'test' END AS split,
       label_id, features
FROM decoded"""
