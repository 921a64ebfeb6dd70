"""Save and load fitted classifiers and vector indexes, so that a model trained in one job can be reused by others.

Each model folder contains a NumPy archive named after the model type and, for an index, the vectors as Parquet. Pickle
is not used, so loading never executes code from the folder. The archive is written last, and existing files are never
overwritten.
"""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from motorlake.llm.kdtree import KdTree
from motorlake.llm.language import LanguageIdentifier
from motorlake.llm.neighbours import ProjectionIndex
from motorlake.llm.quality import QualityClassifier
from motorlake.sources.folders import Folder

QUALITY = "quality-classifier.npz"
LANGUAGE = "language-identifier.npz"
INDEX = "projection-index.npz"
VECTORS_DIR = "vectors"
CLASSIFIER_ARRAYS = ("projection", "vectors", "labels")
LANGUAGE_ID_ARRAYS = ("features", "edges", "language", "gain")


def save_quality_classifier(
    spark: SparkSession, classifier: QualityClassifier, path: str
) -> None:
    """Save the LSA projection and the labelled vectors. The training texts are not stored."""
    _write_arrays(
        spark,
        path,
        QUALITY,
        neighbours=classifier.neighbours,
        **dict(zip(CLASSIFIER_ARRAYS, classifier.examples.value)),
    )


def load_quality_classifier(spark: SparkSession, path: str) -> QualityClassifier:
    """Load a saved quality classifier, which produces the same scores as the original."""
    arrays = _read_arrays(spark, path, QUALITY)
    examples = spark.sparkContext.broadcast(
        tuple(arrays[name] for name in CLASSIFIER_ARRAYS)
    )
    return QualityClassifier(examples, int(arrays["neighbours"]))


def save_language_identifier(
    spark: SparkSession, identifier: LanguageIdentifier, path: str
) -> None:
    """Save the languages and the log frequencies of their hashed words and n-grams."""
    frequencies = dict(zip(LANGUAGE_ID_ARRAYS, identifier.frequencies.value))
    _write_arrays(spark, path, LANGUAGE, languages=identifier.languages, **frequencies)


def load_language_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load a saved language identifier, which produces the same predictions as the original."""
    arrays = _read_arrays(spark, path, LANGUAGE)
    frequencies = spark.sparkContext.broadcast(
        tuple(arrays[name] for name in LANGUAGE_ID_ARRAYS)
    )
    return LanguageIdentifier(tuple(arrays["languages"].tolist()), frequencies)


def save_index(spark: SparkSession, index: ProjectionIndex, path: str) -> None:
    """Write the vectors and their cells from the executors, then save the projection and the cell boundaries."""
    index.vectors.write.parquet(f"{path}/{VECTORS_DIR}")
    sizes = [index.neighbours, index.cell_vectors]
    _write_arrays(
        spark,
        path,
        INDEX,
        directions=index.directions,
        axes=index.cells.axes,
        cuts=index.cells.cuts,
        sizes=sizes,
    )


def load_index(spark: SparkSession, path: str) -> ProjectionIndex:
    """Load a saved index, which returns the same results as the original and depends only on ``path``."""
    arrays = _read_arrays(spark, path, INDEX)
    vectors = spark.read.parquet(f"{path}/{VECTORS_DIR}")
    cells = KdTree(arrays["axes"], arrays["cuts"])
    return ProjectionIndex(
        vectors, arrays["directions"], cells, *arrays["sizes"].tolist()
    )


def _write_arrays(
    spark: SparkSession, path: str, name: str, **arrays: ArrayLike
) -> None:
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    Folder(spark, path).write_bytes(name, archive.getvalue())


def _read_arrays(spark: SparkSession, path: str, name: str) -> Mapping[str, np.ndarray]:
    folder = Folder(spark, path)
    if not folder.has(name):
        raise FileNotFoundError(f"{path} holds no {name}")
    return np.load(io.BytesIO(folder.read_bytes(name)), allow_pickle=False)
