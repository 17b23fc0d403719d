"""House-price jobs: raw-load validation, features, chi-square selection, linear models.

Input is the raw house table: every column text, as a header CSV yields it. Numeric
fields and the price are read with the lenient integer rule (see
``featureflow.functions.parsing``). Every model variant follows the same shape:

    read -> type -> keep complete rows -> split by id -> fit on train -> score all

Fits are eager (one statistics pass each); the returned predictions are lazy column
arithmetic over the kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.parsing import is_na_marker, lenient_int
from featureflow.operators import chisq, regression
from featureflow.operators.approx import quantiles
from featureflow.operators.features import (
    BEDROOM_SPLITS,
    Levels,
    bucketize,
    fit_levels,
    fit_ranges,
    level_index,
    min_max_long,
    min_max_scaled,
)
from featureflow.operators.prepare import TEST, TRAIN, cast_lenient, complete_rows, side_of
from featureflow.session import work_path
from featureflow.sources.csv import read_header_csv
from featureflow.sources.tables import read_table

# The 27 integer measures, in feature-vector order.
NUMERIC_FIELDS = (
    "lot_frontage", "lot_area", "mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2",
    "bsmt_unf_sf", "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "low_qual_fin_sf",
    "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath", "full_bath", "half_bath",
    "bedroom_abv_gr", "kitchen_abv_gr", "tot_rms_abv_grd", "fireplaces", "garage_cars",
    "garage_area", "wood_deck_sf", "open_porch_sf", "enclosed_porch", "three_ssn_porch",
    "screen_porch", "pool_area",
)
# The 52 categorical level codes, in one-hot block order.
CATEGORICAL_FIELDS = (
    "ms_sub_class", "ms_zoning", "street", "alley", "lot_shape", "land_contour",
    "utilities", "lot_config", "land_slope", "neighborhood", "condition1", "condition2",
    "bldg_type", "house_style", "overall_qual", "overall_cond", "year_built",
    "year_remod_add", "roof_style", "roof_matl", "exterior1st", "exterior2nd",
    "mas_vnr_type", "exter_qual", "exter_cond", "foundation", "bsmt_qual", "bsmt_cond",
    "bsmt_exposure", "bsmt_fin_type1", "bsmt_fin_type2", "heating", "heating_qc",
    "central_air", "electrical", "kitchen_qual", "functional", "fireplace_qu",
    "garage_type", "garage_yr_blt", "garage_finish", "garage_qual", "garage_cond",
    "paved_drive", "pool_qc", "fence", "misc_feature", "misc_val", "mo_sold", "yr_sold",
    "sale_type", "sale_condition",
)
# The four size fields of the baseline model.
BASELINE_FIELDS = ("lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area")
LABEL = "sale_price"
BEDROOMS = "bedroom_abv_gr"
SELECTED_COUNT = 20
SELECTED_PENALTY = 0.3
SWEEP_PENALTIES = (0.0, 0.3, 3.0, 30.0, 300.0)
PRICE_BAND_WIDTH = 100_000
DEFAULT_SEED = 42
TRAIN_FRACTION = 0.7

VARIANTS = (
    "baseline", "numeric", "selected", "scaled", "bucketized", "one_hot", "all_features",
)


def read_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "houses")


def typed(raw: DataFrame) -> DataFrame:
    """Numeric fields and the label as 32-bit integers; categories stay text."""
    return cast_lenient(raw, (*NUMERIC_FIELDS, LABEL))


def _num(fields: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f, F.col(f)) for f in fields]


# ---------------------------------------------------------------- raw-load checks


def column_quality(raw: DataFrame) -> DataFrame:
    """Per column other than id: rows, NULLs, 'NA' markers, unreadable numbers, distincts."""
    cols = [c for c in raw.columns if c != "id"]
    numeric_like = [*NUMERIC_FIELDS, LABEL]
    long = raw.select(*cols).unpivot([], cols, "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    v = F.col("value")
    unreadable = v.isNotNull() & ~is_na_marker(v) & lenient_int(v).isNull()
    per = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(v.isNull(), F.col("cnt")).otherwise(0)).alias("n_null"),
        F.sum(F.when(is_na_marker(v), F.col("cnt")).otherwise(0)).alias("n_na"),
        F.sum(F.when(unreadable, F.col("cnt")).otherwise(0)).alias("n_bad"),
        F.count(v).alias("n_distinct"),
    )
    return per.select(
        "column_name",
        F.col("n_rows").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.col("n_na").cast("bigint"),
        F.when(F.col("column_name").isin(numeric_like), F.col("n_bad"))
        .cast("bigint")
        .alias("n_unreadable"),
        F.col("n_distinct").cast("bigint"),
    )


def split_sides(raw: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One row per distinct id with its side; a function of (seed, id) only."""
    return raw.select("id").distinct().select("id", side_of("id", seed, train_fraction).alias("side"))


# ---------------------------------------------------------------- features


def feature_ranges(raw: DataFrame) -> DataFrame:
    kept = complete_rows(typed(raw), NUMERIC_FIELDS)
    return min_max_long(kept, NUMERIC_FIELDS)


def scaled_features(raw: DataFrame) -> DataFrame:
    """Long form ``id, feature, value, scaled`` over rows complete in all 27 fields."""
    kept = complete_rows(typed(raw), NUMERIC_FIELDS)
    ranges = fit_ranges(kept, NUMERIC_FIELDS)
    cells = [
        F.struct(F.col(f).alias("value"), min_max_scaled(f, ranges[f]).cast("double").alias("scaled")).alias(f)
        for f in NUMERIC_FIELDS
    ]
    return (
        kept.select("id", *cells)
        .unpivot(["id"], list(NUMERIC_FIELDS), "feature", "c")
        .select("id", "feature", "c.value", "c.scaled")
    )


def category_levels(raw: DataFrame) -> DataFrame:
    return level_index(raw, CATEGORICAL_FIELDS).select("field", "level", "frequency", "level_index")


def one_hot_positions(raw: DataFrame) -> DataFrame:
    """Per row and categorical field: level index, block width and hot position.

    Cells are joined to the dictionary of levels, whatever its size.
    """
    index = level_index(raw, CATEGORICAL_FIELDS)
    sizes = index.groupBy("field").agg((F.count(F.lit(1)) - 1).cast("int").alias("width"))
    dictionary = index.join(sizes.where(F.col("width") > 0), "field").select(
        "field", "level", "level_index", "width"
    )
    cells = raw.select("id", *CATEGORICAL_FIELDS).unpivot(["id"], list(CATEGORICAL_FIELDS), "field", "level")
    joined = cells.where(F.col("level").isNotNull()).join(dictionary, ["field", "level"])
    return joined.select(
        "id",
        "field",
        "level_index",
        "width",
        F.when(F.col("level_index") < F.col("width"), F.col("level_index")).cast("int").alias("hot_position"),
    )


def bedroom_buckets(raw: DataFrame) -> DataFrame:
    beds = lenient_int(BEDROOMS)
    return raw.select("id", beds.alias("bedrooms"), bucketize(beds, BEDROOM_SPLITS).alias("bucket"))


def numeric_vectors(raw: DataFrame) -> DataFrame:
    kept = complete_rows(typed(raw), NUMERIC_FIELDS)
    return kept.select(
        "id",
        F.array(*[F.col(f).cast("double") for f in NUMERIC_FIELDS]).alias("features"),
        F.col(LABEL).alias("label"),
    )


def price_by_bucket(raw: DataFrame) -> DataFrame:
    rows = raw.select(
        bucketize(lenient_int(BEDROOMS), BEDROOM_SPLITS).alias("bucket"),
        lenient_int(LABEL).alias("price"),
    ).where(F.col("bucket").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("price").cast("double")).alias("avg_price")
    )


def price_quantiles(raw: DataFrame) -> DataFrame:
    rows = raw.select("neighborhood", lenient_int(LABEL).alias("price")).where(
        F.col("price").isNotNull()
    )
    return rows.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_rows"), quantiles("price", [0.5, 0.9]).alias("q")
    ).select(
        "neighborhood",
        "n_rows",
        F.col("q")[0].cast("int").alias("price_p50"),
        F.col("q")[1].cast("int").alias("price_p90"),
    )


# ---------------------------------------------------------------- chi-square


def _complete_numeric(raw: DataFrame) -> DataFrame:
    return complete_rows(typed(raw), (*NUMERIC_FIELDS, LABEL))


def chi_square(spark: SparkSession, raw: DataFrame) -> DataFrame:
    return chisq.chi_square_scores(spark, _complete_numeric(raw), NUMERIC_FIELDS, LABEL)


def chi_square_binned(spark: SparkSession, raw: DataFrame, width: int = PRICE_BAND_WIDTH) -> DataFrame:
    kept = _complete_numeric(raw).withColumn(LABEL, F.floor(F.col(LABEL) / F.lit(width)))
    return chisq.chi_square_scores(spark, kept, NUMERIC_FIELDS, LABEL)


def chi_square_selected(spark: SparkSession, raw: DataFrame, k: int = SELECTED_COUNT) -> DataFrame:
    scores = chisq.chi_square_rows(_complete_numeric(raw), NUMERIC_FIELDS, LABEL)
    chosen = set(chisq.select_top_rows(scores, NUMERIC_FIELDS, k))
    rows = [(r["feature"], r["p_value"]) for r in scores if r["feature"] in chosen]
    return spark.createDataFrame(rows, "feature string, p_value double")


# ---------------------------------------------------------------- models


def _idx(field: str) -> str:
    return f"{field}__idx"


@dataclass
class Prepared:
    """Typed house rows for fits and scores.

    Columns: id, side, the label, the 27 integers, the bedroom bucket and, when a
    level dictionary is given, one level index per categorical field. Each pass
    parses only the columns it uses.
    """

    table: DataFrame
    levels: dict[str, Levels] | None

    def one_hot(self) -> list[Levels]:
        return [self.levels[f].bound_to(_idx(f)) for f in CATEGORICAL_FIELDS]

    def kept(self, fields: Sequence[str], categorical: bool = False) -> DataFrame:
        """Rows complete in ``fields`` and the label (and every category, if asked)."""
        cols = [*fields, LABEL] + ([_idx(f) for f in CATEGORICAL_FIELDS] if categorical else [])
        return complete_rows(self.table, cols)


def prepare(
    spark: SparkSession,
    raw: DataFrame,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_FRACTION,
    with_levels: bool = False,
    stored: bool = False,
) -> Prepared:
    """Type the rows of ``raw``.

    ``stored`` writes them under the shared checkpoint folder first, which pays when
    many fits read all columns.
    """
    levels = fit_levels(raw, CATEGORICAL_FIELDS) if with_levels else None
    cols = [
        F.col("id"),
        side_of("id", seed, train_fraction).alias("side"),
        *[lenient_int(f).alias(f) for f in (*NUMERIC_FIELDS, LABEL)],
    ]
    if levels:
        cols += [levels[f].index_of(f).alias(_idx(f)) for f in CATEGORICAL_FIELDS]
    rows = raw.select(*cols).withColumn("bedroom_bucket", bucketize(BEDROOMS, BEDROOM_SPLITS))
    if stored:
        path = work_path(spark, "houses", "prepared")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
    return Prepared(rows, levels)


def _bucket_col() -> tuple[str, Column]:
    return ("bedroom_bucket", F.col("bedroom_bucket"))


def _layout(variant: str, prepared: Prepared | None = None, fields: Sequence[str] = NUMERIC_FIELDS) -> regression.Layout:
    if variant == "baseline":
        return regression.Layout(_num(BASELINE_FIELDS))
    if variant in ("numeric", "selected", "scaled"):
        return regression.Layout(_num(fields))
    if variant == "bucketized":
        return regression.Layout(_num(NUMERIC_FIELDS), tail=[_bucket_col()])
    if variant == "one_hot":
        return regression.Layout(_num(NUMERIC_FIELDS), prepared.one_hot())
    if variant == "all_features":
        return regression.Layout(_num(NUMERIC_FIELDS), prepared.one_hot(), [_bucket_col()])
    raise ValueError(f"unknown variant {variant}")


def _score(kept: DataFrame, layout: regression.Layout, fit: regression.LinearFit) -> DataFrame:
    return kept.select(
        "id",
        "side",
        F.col(LABEL).alias("label"),
        layout.linear_expr(fit.coefficients, fit.intercept).alias("prediction"),
    )


def _fit_train(kept: DataFrame, layout: regression.Layout, penalty: float = 0.0) -> regression.LinearFit:
    moments = regression.fit_moments(kept.where(F.col("side") == TRAIN), layout, F.col(LABEL))
    return regression.solve(moments, penalty)


def _variant_rows(prepared: Prepared, variant: str) -> tuple[DataFrame, regression.Layout, float]:
    """Kept rows, feature layout and penalty of one variant over a prepared table."""
    if variant == "baseline":
        return prepared.kept(BASELINE_FIELDS), _layout(variant), 0.0
    if variant in ("numeric", "bucketized"):
        return prepared.kept(NUMERIC_FIELDS), _layout(variant), 0.0
    if variant == "scaled":
        kept = prepared.kept(NUMERIC_FIELDS)
        ranges = fit_ranges(kept, NUMERIC_FIELDS)
        scaled = kept.select(
            "id", "side", LABEL, *[min_max_scaled(f, ranges[f]).alias(f) for f in NUMERIC_FIELDS]
        )
        return scaled, _layout(variant), 0.0
    if variant == "selected":
        first = prepared.kept(NUMERIC_FIELDS)
        scores = chisq.chi_square_rows(first.where(F.col("side") == TRAIN), NUMERIC_FIELDS, LABEL)
        chosen = chisq.select_top_rows(scores, NUMERIC_FIELDS, SELECTED_COUNT)
        return prepared.kept(chosen), _layout(variant, fields=chosen), SELECTED_PENALTY
    if variant in ("one_hot", "all_features"):
        return prepared.kept(NUMERIC_FIELDS, categorical=True), _layout(variant, prepared), 0.0
    raise ValueError(f"unknown variant {variant}")


def predictions_of(prepared: Prepared, variant: str, errors_path: str | None = None) -> DataFrame:
    """``id, side, label, prediction`` of one variant, fitted on its training side.

    With ``errors_path`` the training and held-out RMSE are written there as a table,
    ``side, n_rows, rmse``.
    """
    kept, layout, penalty = _variant_rows(prepared, variant)
    predictions = _score(kept, layout, _fit_train(kept, layout, penalty))
    if errors_path:
        side_errors(predictions).coalesce(1).write.parquet(errors_path)
    return predictions


def variant_predictions(
    raw: DataFrame,
    variant: str,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_FRACTION,
    errors_path: str | None = None,
) -> DataFrame:
    """``id, side, label, prediction`` for one model variant (see module docstring)."""
    spark = raw.sparkSession
    prepared = prepare(spark, raw, seed, train_fraction, with_levels=variant in ("one_hot", "all_features"))
    return predictions_of(prepared, variant, errors_path)


def house_price_from_csv(
    spark: SparkSession, csv_path: str, variant: str, errors_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The full job for one variant: read the header CSV as text, fit, report, score.

    The predictions are returned; training and held-out RMSE are a table at ``errors_path``.
    """
    raw = read_header_csv(spark, csv_path)
    return variant_predictions(raw, variant, seed, errors_path=errors_path)


def side_errors(predictions: DataFrame) -> DataFrame:
    """Training and held-out error: ``side, n_rows, rmse``."""
    return predictions.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"), regression.rmse(predictions).alias("rmse")
    )


def variant_comparison(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per variant: rows and RMSE per side, all on one id-based split.

    All variants share one prepared table. The seven fits are independent, so they
    are submitted as concurrent Spark jobs; the errors of all seven then come from
    one union-and-aggregate pass.
    """
    prepared = prepare(raw.sparkSession, raw, seed, with_levels=True, stored=True)

    def fitted(v: str) -> DataFrame:
        return predictions_of(prepared, v).select(F.lit(v).alias("variant"), "side", "label", "prediction")

    with ThreadPoolExecutor(max_workers=len(VARIANTS)) as pool:
        parts = list(pool.map(fitted, VARIANTS))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    err = F.col("label").cast("double") - F.col("prediction")
    sq = err * err
    is_train = F.col("side") == TRAIN
    is_test = F.col("side") == TEST
    errors = union.groupBy("variant").agg(
        F.count(F.when(is_train, 1)).alias("n_train"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.sqrt(F.avg(F.when(is_train, sq))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(is_test, sq))).alias("test_rmse"),
    )
    # A variant without kept rows still gets its row, with zero counts.
    names = raw.sparkSession.createDataFrame([(v,) for v in VARIANTS], "variant string")
    return names.join(errors, "variant", "left").select(
        "variant",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "train_rmse",
        "test_rmse",
    )


def all_feature_vectors(raw: DataFrame) -> DataFrame:
    prepared = prepare(raw.sparkSession, raw, with_levels=True)
    layout = _layout("all_features", prepared)
    return prepared.kept(NUMERIC_FIELDS, categorical=True).select(
        "id", F.col(LABEL).alias("label"), layout.as_array().alias("features")
    )


def _number(x: float) -> float | None:
    """NaN (no rows to fit) becomes NULL in result rows."""
    return None if x is None or x != x else float(x)


def _all_rows_fit(raw: DataFrame, fields: Sequence[str], penalty: float = 0.0):
    prepared = prepare(raw.sparkSession, raw)
    kept = prepared.kept(fields)
    layout = regression.Layout(_num(fields))
    fit = regression.solve(regression.fit_moments(kept, layout, F.col(LABEL)), penalty)
    return kept, layout, fit


def least_squares_coefficients(spark: SparkSession, raw: DataFrame) -> DataFrame:
    _, _, fit = _all_rows_fit(raw, BASELINE_FIELDS)
    return regression.coefficient_table(spark, BASELINE_FIELDS, fit)


def ridge_coefficients(spark: SparkSession, raw: DataFrame, penalty: float = SELECTED_PENALTY) -> DataFrame:
    _, _, fit = _all_rows_fit(raw, NUMERIC_FIELDS, penalty)
    return regression.coefficient_table(spark, NUMERIC_FIELDS, fit)


def baseline_residuals(raw: DataFrame) -> DataFrame:
    kept, layout, fit = _all_rows_fit(raw, BASELINE_FIELDS)
    pred = layout.linear_expr(fit.coefficients, fit.intercept)
    return kept.select(
        "id",
        F.col(LABEL).alias("label"),
        pred.alias("prediction"),
        (F.col(LABEL).cast("double") - pred).alias("residual"),
    )


def training_summary(spark: SparkSession, raw: DataFrame) -> DataFrame:
    _, _, fit = _all_rows_fit(raw, NUMERIC_FIELDS)
    row = (int(fit.moments.n), _number(fit.train_rmse), _number(fit.r2), int(fit.iterations))
    return spark.createDataFrame([row], "n_rows bigint, train_rmse double, r2 double, iterations int")


def one_hot_moments(spark: SparkSession, raw: DataFrame) -> regression.Moments:
    prepared = prepare(spark, raw, with_levels=True)
    layout = _layout("one_hot", prepared)
    return regression.fit_moments(prepared.kept(NUMERIC_FIELDS, categorical=True), layout, F.col(LABEL))


def one_hot_iterative(spark: SparkSession, raw: DataFrame, max_iter: int = 1000) -> DataFrame:
    moments = one_hot_moments(spark, raw)
    fit = regression.solve_iterative(moments, max_iter=max_iter)
    row = (int(moments.n), _number(fit.train_rmse), int(fit.iterations))
    return spark.createDataFrame([row], "n_rows bigint, train_rmse double, iterations int")


def penalty_sweep(
    spark: SparkSession,
    raw: DataFrame,
    penalties: Sequence[float] = SWEEP_PENALTIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and held-out RMSE per ridge penalty from two statistics passes in total."""
    kept = prepare(spark, raw, seed).kept(NUMERIC_FIELDS)
    layout = regression.Layout(_num(NUMERIC_FIELDS))
    train = regression.fit_moments(kept.where(F.col("side") == TRAIN), layout, F.col(LABEL))
    test = regression.fit_moments(kept.where(F.col("side") == TEST), layout, F.col(LABEL))
    rows = []
    for lam in penalties:
        fit = regression.solve(train, float(lam))
        rows.append((float(lam), fit.train_rmse, regression.held_out_rmse(test, fit)))
    return spark.createDataFrame(rows, "penalty double, train_rmse double, test_rmse double")


# ---------------------------------------------------------------- jobs over a tables folder


def house_column_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_quality(read_houses(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_sides(read_houses(spark, tables_dir))


def feature_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ranges(read_houses(spark, tables_dir))


def min_max_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_features(read_houses(spark, tables_dir))


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_levels(read_houses(spark, tables_dir))


def one_hot_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_hot_positions(read_houses(spark, tables_dir))


def bedroom_bucket_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bedroom_buckets(read_houses(spark, tables_dir))


def numeric_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_vectors(read_houses(spark, tables_dir))


def all_feature_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_feature_vectors(read_houses(spark, tables_dir))


def chi_square_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chi_square(spark, read_houses(spark, tables_dir))


def chi_square_scores_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chi_square_binned(spark, read_houses(spark, tables_dir))


def chi_square_selected_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chi_square_selected(spark, read_houses(spark, tables_dir))


def least_squares_coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_squares_coefficients(spark, read_houses(spark, tables_dir))


def ridge_coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridge_coefficients(spark, read_houses(spark, tables_dir))


def house_price_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_residuals(read_houses(spark, tables_dir))


def one_hot_iterative_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_hot_iterative(spark, read_houses(spark, tables_dir))


def price_by_bedroom_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_bucket(read_houses(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_quantiles(read_houses(spark, tables_dir))


def house_price_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "baseline")


def house_price_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "numeric")


def house_price_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "selected")


def house_price_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "scaled")


def house_price_bucketized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "bucketized")


def house_price_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "one_hot")


def house_price_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_predictions(read_houses(spark, tables_dir), "all_features")


def house_price_variant_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variant_comparison(read_houses(spark, tables_dir))


def ridge_penalty_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty_sweep(spark, read_houses(spark, tables_dir))


def training_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_summary(spark, read_houses(spark, tables_dir))
