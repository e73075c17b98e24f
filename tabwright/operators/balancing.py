"""Balance the classes of the training set by undersampling or SMOTE. Test rows are left unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, zip_with

from tabwright.functions.columns import column, quoted
from tabwright.functions.randomness import DEFAULT_SEED, random_below, random_fraction
from tabwright.operators.joins import LookupTable, union_all
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.neighbours.join import knn_join
from tabwright.operators.ordering import number_rows
from tabwright.operators.sampling import TAG, TRAIN, RandomOrder
from tabwright.runtime import small_table, task_count

# Neighbour pairs repeat each sample's features many times. Random draws are spread evenly over the pairs, so a
# broadcast is only needed to avoid join skew when there are few pairs.
PAIR_BROADCAST_BYTES = 4 << 20


def undersampling_mask(
    data: LabelledDataset, seed: int = DEFAULT_SEED
) -> tuple[Column, int | None]:
    """Return a mask of the rows kept by undersampling, and the size of the smallest training class."""
    order = RandomOrder(data.train, data.id_column, data.label, "undersample", seed)
    minority_size = min(order.sizes.values(), default=None)
    is_sampled = order.segment({label: [minority_size] for label in order.sizes}) == 0
    return (col(TAG) != TRAIN) | is_sampled, minority_size


def undersample(data: LabelledDataset, seed: int = DEFAULT_SEED) -> LabelledDataset:
    """Randomly undersample every training class to the size of the smallest."""
    return data.keep_train(undersampling_mask(data, seed)[0])


def synthetic_cases(
    data: LabelledDataset, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate SMOTE samples (Chawla et al. 2002) to bring each class of two or more rows up to the majority size.

    Each sample is interpolated a random fraction ``gap`` of the way from a random row, ``base_id``, to a random one of
    its ``k`` nearest neighbours in the same class, ``neighbour_id``. Samples are numbered from 1 in ``synthetic_no``.
    """
    sizes = data.class_sizes()
    class_dfs = []
    n_generated = 0
    for label, size in sizes.items():
        if 2 <= size < max(sizes.values()):
            sample_ids = range(
                n_generated + 1, n_generated + 1 + max(sizes.values()) - size
            )
            class_dfs.append(_interpolate_class(data, label, sample_ids, k, seed))
            n_generated += len(sample_ids)
    if class_dfs:
        return union_all(class_dfs)
    id_type = data.rows.schema[data.id_column].dataType.simpleString()
    schema = f"synthetic_no long, {quoted(data.label)} int, base_id {id_type}, neighbour_id {id_type}, gap double"
    return small_table(data.rows.sparkSession, [], f"{schema}, features array<double>")


def _interpolate_class(
    data: LabelledDataset, label: int, sample_ids: range, k: int, seed: int
) -> DataFrame:
    spark = data.rows.sparkSession
    size = data.class_sizes()[label]
    class_rows = data.train.where(column(data.label) == label)
    points = class_rows.select(
        column(data.id_column).alias("id"),
        data.vector.alias("vector"),
        data.vector.alias("point"),
    )
    neighbours = knn_join(points, points, k, exclude_self=True, sizes=(size, size))
    positions = number_rows(
        points.select("id", lit(label).alias("label")), ["label"], ["id"], "base_no"
    )
    edges = neighbours.join(positions, "id").select(
        "base_no", "id", "point", posexplode("neighbours").alias("choice", "other")
    )
    draws = spark.range(
        sample_ids.start,
        sample_ids.stop,
        numPartitions=task_count(spark, len(sample_ids)),
    ).select(
        col("id").alias("synthetic_no"),
        random_below(size, "smote base", seed, "id").alias("base_no"),
        random_below(min(k, size - 1), "smote neighbour", seed, "id")
        .cast("int")
        .alias("choice"),
        random_fraction("smote gap", seed, "id").alias("gap"),
    )
    return (
        LookupTable.of(edges, ["base_no", "choice"], PAIR_BROADCAST_BYTES)
        .join(draws)
        .select(
            "synthetic_no",
            lit(label).alias(data.label),
            col("id").alias("base_id"),
            col("other.id").alias("neighbour_id"),
            "gap",
            zip_with(
                "point",
                "other.point",
                lambda base, other: base + col("gap") * (other - base),
            ).alias("features"),
        )
    )


def with_synthetic_cases(
    data: LabelledDataset, synthetic: DataFrame
) -> LabelledDataset:
    """Append the output of :func:`synthetic_cases` to the training set, with integer ids above the current maximum."""
    max_id = data.rows.agg(F.max(column(data.id_column))).first()[0] or 0
    new_rows = synthetic.selectExpr(
        f"synthetic_no + {max_id} AS {quoted(data.id_column)}",
        f"'{TRAIN}' AS {TAG}",
        quoted(data.label),
        *[
            f"features[{index}] AS {quoted(name)}"
            for index, name in enumerate(data.features)
        ],
    )
    return data.with_rows(data.rows.unionByName(new_rows))


def smote(
    data: LabelledDataset, k: int = 5, seed: int = DEFAULT_SEED
) -> LabelledDataset:
    """Oversample the minority training classes with :func:`synthetic_cases`."""
    return with_synthetic_cases(data, synthetic_cases(data, k, seed))
