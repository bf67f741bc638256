"""Growing-climate similarity between cells: k-means zones and nearest-neighbour analogues."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, lit, stddev_pop, when

from sunloam.functions.stats import amplitude
from sunloam.operators.neighbours import nearest_neighbours
from sunloam.operators.series import CELL_KEYS, per_cell
from sunloam.runtime import checkpoint

# Heat, seasonality, moisture and light.
CLIMATE_FEATURES = ("GDD_Annual", "Temp_Amplitude", "SWVL2_Mean", "Mean_Annual_DLI")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in CLIMATE_FEATURES)


def _standardise_cell_features(aligned_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return cells with non-null DLI, with z-scores added, and whether any feature varies."""
    valid_df = aligned_df.filter(isnotnull("Mean_Annual_DLI"))
    cells_df = checkpoint(
        per_cell(valid_df, {name: F.max(name) for name in CLIMATE_FEATURES})
    )
    feature_stats = cells_df.agg(
        *(
            when(amplitude(col(name)) > 0, array(avg(name), stddev_pop(name)))
            for name in CLIMATE_FEATURES
        )
    ).first()
    z_scores = (
        (col(name) - mean_std[0]) / mean_std[1] if mean_std else lit(0.0)
        for name, mean_std in zip(CLIMATE_FEATURES, feature_stats)
    )
    return cells_df.withColumns(dict(zip(_SCALED_FEATURES, z_scores))), any(
        feature_stats
    )


def climate_zones(aligned_df: DataFrame, num_zones: int = 6) -> DataFrame:
    """Cluster cells with k-means on the four climate features. Zones are numbered from 1."""
    cells_df, has_variance = _standardise_cell_features(aligned_df)
    if not has_variance:
        return cells_df.select(*CELL_KEYS, *CLIMATE_FEATURES, lit(1).alias("zone"))
    features_df = cells_df.withColumn(
        "features", array_to_vector(array(*_SCALED_FEATURES))
    )
    model = KMeans(k=num_zones, maxIter=100, tol=0.01, seed=0).fit(features_df)
    return model.transform(features_df).select(
        *CELL_KEYS, *CLIMATE_FEATURES, (col("prediction") + 1).alias("zone")
    )


def climate_analogues(aligned_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each cell's ``k`` nearest neighbours by climate features, excluding itself."""
    cells_df, _ = _standardise_cell_features(aligned_df)
    return nearest_neighbours(cells_df, CELL_KEYS, _SCALED_FEATURES, k).select(
        *CELL_KEYS,
        col("rank").alias("analogue_rank"),
        *(col(f"other_{axis}").alias(f"analogue_{axis}") for axis in CELL_KEYS),
        "distance",
    )
