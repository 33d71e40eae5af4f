"""A file-based model registry with one directory per series.

``<root>/id=<key>/latest.json`` points to a version, and ``<root>/id=<key>/v<version>/metadata.json``
holds a version's metadata. Files are represented as rows of ``(path, content, modified_at)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    inline,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    translate,
    when,
)

from shelfcast.functions.text import parse_json_object

FOLDER_PREFIX = "models/daily/id="

_IN_FOLDER = rf"\A{FOLDER_PREFIX}([^/]*)/"
_POINTER_PATH = _IN_FOLDER + r"latest\.json\z"
_VERSION_FOLDER = _IN_FOLDER + r"v([^/]*)"
_METADATA_PATH = _VERSION_FOLDER + r"/metadata\.json\z"

_METADATA_FIELDS = """
    series_id string, version string, best_model string, note string, horizon_days int,
    cv_mape struct<naive double, xgb double>, cv_rmse struct<naive double, xgb double>,
    features array<string>, xgb_params struct<n_estimators double, learning_rate double>
"""


def series_key(id_col: str) -> Column:
    """Return a series' directory key. Ids that differ only in ``/`` versus ``_`` collide."""
    return translate(id_col, "/", "_")


def model_dir(key_col: str = "series_key", version_col: str = "version") -> Column:
    """Return the directory path of a series' model version."""
    return concat(lit(FOLDER_PREFIX), key_col, lit("/v"), version_col)


def folder_key(path_col: str) -> Column:
    """Extract the series key from a path, or null if the path is not in a series directory."""
    return when(
        col(path_col).rlike(_IN_FOLDER), regexp_extract(path_col, _IN_FOLDER, 1)
    )


def read_registry_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under the ``id=<key>`` directories in ``folder``, normalising their path prefix."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path_suffix = regexp_extract("path", r"/id=([^/]*/(?:[^/]*/)?[^/]*)\z", 1)
    return files.filter(path_suffix != "").select(
        concat(lit(FOLDER_PREFIX), path_suffix).alias("path"),
        col("content").cast("string"),
        _to_utc_ntz("modificationTime").alias("modified_at"),
    )


def parse_pointers(files: DataFrame) -> DataFrame:
    """Return ``(series_key, version)`` for each pointer file; the version is null if missing or not a string."""
    version = col("pointer.version")
    return (
        files.filter(col("path").rlike(_POINTER_PATH))
        .withColumn("pointer", parse_json_object(col("content"), "version variant"))
        .select(
            folder_key("path").alias("series_key"),
            when(schema_of_variant(version) == "STRING", version.cast("string")).alias(
                "version"
            ),
        )
    )


def parse_metadata_files(files: DataFrame) -> DataFrame:
    """Filter to metadata files and extract ``series_key`` and ``version`` from the path.

    ``document`` holds the parsed content, or null if the content is not a single valid JSON object.
    """
    return files.filter(col("path").rlike(_METADATA_PATH)).withColumns(
        {
            "series_key": regexp_extract("path", _METADATA_PATH, 1),
            "version": regexp_extract("path", _METADATA_PATH, 2),
            "document": parse_json_object(col("content"), _METADATA_FIELDS),
        }
    )


def parse_metadata_documents(files: DataFrame) -> DataFrame:
    """Return the fields of each parseable metadata document, with its ``series_key`` and ``model_dir``."""
    document_fields = inline(array_compact(array("document")))
    return (
        parse_metadata_files(files)
        .select("series_key", model_dir().alias("model_dir"), "document")
        .select("series_key", "model_dir", document_fields)
    )


def version_folder(path_col: str) -> Column:
    """Extract the ``model_dir`` from a file path, or null if the file is not in a version directory."""
    return nullif(regexp_extract(path_col, f"({_VERSION_FOLDER})/", 1), lit(""))


def with_key_and_version(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``model_dir`` is a version directory, and extract its ``series_key`` and ``version``."""
    pattern = _VERSION_FOLDER + r"\z"
    columns = {
        "series_key": regexp_extract("model_dir", pattern, 1),
        "version": regexp_extract("model_dir", pattern, 2),
    }
    return df.filter(col("model_dir").rlike(pattern)).withColumns(columns)


def as_registry_files(models: DataFrame) -> DataFrame:
    """Convert ``ModelRegistry`` rows to metadata files, plus a pointer to the latest version per series key."""
    score_exprs = [
        f"struct(naive_{metric} AS naive, xgb_{metric} AS xgb) AS {metric}"
        for metric in ("cv_mape", "cv_rmse")
    ]
    fields = [
        "series_id",
        "version",
        "best_model",
        "learner",
        "note",
        *score_exprs,
        "horizon_days",
        "features",
    ]
    document = expr(
        f"to_json(struct({', '.join(fields)}, parse_json(tree_settings) AS xgb_params))"
    )
    keyed_models = models.withColumn("series_key", series_key("series_id"))
    metadata = keyed_models.select(
        concat(model_dir(), lit("/metadata.json")), document, "saved_at"
    )
    latest_versions = keyed_models.groupBy("series_key").agg(
        F.max(struct("saved_at", "version")).alias("last")
    )
    pointer_path = concat(lit(FOLDER_PREFIX), "series_key", lit("/latest.json"))
    pointers = latest_versions.select(
        pointer_path, to_json(struct("last.version")), "last.saved_at"
    )
    return metadata.union(pointers).toDF("path", "content", "modified_at")


def as_saved_models(models: DataFrame) -> DataFrame:
    """Convert ``ModelRegistry`` rows to the saved model rows that correspond to ``as_registry_files``."""
    keyed_models = models.withColumn("series_key", series_key("series_id"))
    return keyed_models.select(model_dir().alias("model_dir"), "base_score", "trees")


def _to_utc_ntz(timestamp_col: str) -> Column:
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp_col}), TIMESTAMP_NTZ '1970-01-01')"
    )
