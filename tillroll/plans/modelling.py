"""Model-based views of sales: revenue forecast, customer segments and churn risk.

Both are fitted by Spark itself. The forecast is a least-squares trend per
country computed with the built-in ``regr_slope``/``regr_intercept``
aggregates, so fitting is one grouped aggregation however many countries
there are. Segments come from Spark ML's k-means over scaled recency,
frequency and monetary value (k-means|| initialisation, fitted on the
executors), numbered by spend with an aggregation of one row per cluster.
Churn risk is a logistic regression (Spark ML) trained on customers'
behaviour before a cut-off and whether they bought after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.plans.customers import customer_rfm


def _month_index(month_start: F.Column) -> F.Column:
    """Months since January 1970 for a month's first day."""
    return (F.year(month_start) - 1970) * 12 + F.month(month_start) - 1


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue per country for the `horizon` months after the latest month in the data.

    The history of a country runs from its first month with sales to the
    latest month in which any country sold, months without sales counting as zero revenue. A straight line is
    fitted to that history by least squares and extended; a forecast below
    zero is reported as zero.
    """
    monthly = (
        sales.where(F.col("invoice_ts").isNotNull())
        .groupBy("country", F.trunc(F.to_date("invoice_ts"), "month").alias("month_start"))
        .agg(F.sum("line_amount").alias("revenue"))
    )
    latest = monthly.agg(F.max("month_start")).scalar()
    span = monthly.groupBy("country").agg(F.min("month_start").alias("first_month")).withColumn("last_month", latest)
    calendar = span.select(
        "country",
        "last_month",
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias(
            "month_start"
        ),
    )
    observed = monthly.select(
        F.col("country").alias("o_country"), F.col("month_start").alias("o_month"), "revenue"
    )
    # A NULL country is a country of its own, so it must match itself.
    same = F.col("country").eqNullSafe(F.col("o_country")) & (
        F.col("month_start") == F.col("o_month")
    )
    history = calendar.join(observed, same, "left").select(
        "country",
        "last_month",
        _month_index(F.col("month_start")).cast("double").alias("t"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("y"),
    )
    fit = history.groupBy("country", "last_month").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean"),
    )
    ahead = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("month_start", F.add_months("last_month", F.col("horizon")))
    t = _month_index(F.col("month_start")).cast("double")
    # One month of history fits no line; its level is carried forward.
    line = F.when(F.col("slope").isNull(), F.col("mean")).otherwise(
        F.col("intercept") + F.col("slope") * t
    )
    return ahead.select(
        "country",
        "month_start",
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(line, F.lit(0.0)).cast("decimal(38,2)").alias("forecast_revenue"),
        F.col("history_months").cast("int").alias("history_months"),
    )


def customer_segments_kmeans(sales: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each customer's behavioural segment from k-means on log-scaled recency, frequency and spend.

    Segments are numbered 1..k by the mean monetary value of their centre,
    from the lowest spenders to the highest.
    """
    rfm = customer_rfm(sales)
    features = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p("recency_days").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.col("monetary").cast("double")).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster"),
        ]
    )
    # Fitting passes over the features many times: materialise them once.
    checkpoint_root(sales.sparkSession)
    features = features.checkpoint(eager=True)
    model = pipeline.fit(features)
    clustered = model.transform(features)
    # Number clusters by their mean spend; one row per cluster, so the window is tiny.
    order = clustered.groupBy("cluster").agg(F.avg("m").alias("spend")).withColumn(
        "segment", F.row_number().over(Window.orderBy("spend", "cluster"))
    )
    return clustered.join(F.broadcast(order.select("cluster", "segment")), "cluster").select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


_CHURN_FEATURES = ["recency_days", "frequency", "monetary", "tenure_days"]


def _behaviour(dated: DataFrame, as_of: Column) -> DataFrame:
    """Per customer: days since the last and first purchase, distinct invoices and spend, at `as_of`."""
    per_invoice = dated.groupBy("customer_id", "invoice_no").agg(
        F.sum("line_amount").alias("revenue"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.min("first_ts").alias("first_ts"),
        F.count("invoice_no").alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(as_of, F.to_date("last_ts")).alias("recency_days"),
        "frequency",
        "monetary",
        F.datediff(as_of, F.to_date("first_ts")).alias("tenure_days"),
    )


def churn_training_set(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Behaviour up to `horizon_days` before the latest sale, labelled 1.0 for customers
    who then bought nothing in the following `horizon_days`."""
    dated = sales.where(F.col("invoice_ts").isNotNull())
    # The cut-off is a scalar subquery over the latest sale, evaluated once.
    cutoff = dated.agg(F.max("invoice_ts") - F.expr(f"INTERVAL {horizon_days} DAYS")).scalar()
    before = dated.where(F.col("invoice_ts") <= cutoff)
    features = _behaviour(before, F.to_date(cutoff))
    returned = (
        dated.where(F.col("invoice_ts") > cutoff)
        .select("customer_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    return features.join(returned, "customer_id", "left").select(
        *features.columns,
        F.when(F.col("returned").isNull(), 1.0).otherwise(0.0).alias("label"),
    )


def _log_features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in _CHURN_FEATURES])


def fit_churn_model(training: DataFrame) -> PipelineModel:
    """A logistic regression on log-scaled, standardised behaviour features."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in _CHURN_FEATURES], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(_log_features(training))


def score_churn(model: PipelineModel, behaviour: DataFrame) -> DataFrame:
    """Probability of buying nothing in the next horizon, per customer."""
    scored = model.transform(_log_features(behaviour))
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_risk"),
        *_CHURN_FEATURES,
    )


def churn_risk_model(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each customer's risk of not buying in the next `horizon_days`, scored on today's behaviour.

    The model learns from how customers behaved up to `horizon_days` before
    the latest sale and whether they bought afterwards; it then scores every
    customer's behaviour as of the latest sale.
    """
    # Fitting passes over the training rows many times: materialise them once.
    checkpoint_root(sales.sparkSession)
    training = churn_training_set(sales, horizon_days).checkpoint(eager=True)
    model = fit_churn_model(training)
    dated = sales.where(F.col("invoice_ts").isNotNull())
    today = dated.agg(F.to_date(F.max("invoice_ts"))).scalar()
    return score_churn(model, _behaviour(dated, today))


def lifetime_value_model(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each customer's expected spend over the next `horizon_days`, from a fitted model.

    Purchases follow a Poisson process whose rate varies between customers as
    a Gamma(r, alpha) distribution; r and alpha are fitted by the method of
    moments on customers' repeat-purchase rates, correcting the observed
    spread for Poisson noise. A customer with x repeat purchases over T days
    since the first one then expects horizon x (r + x) / (alpha + T) purchases.
    The value of a purchase is the customer's mean invoice value shrunk towards
    the population mean by how many invoices it rests on (between- and
    within-customer variances, also fitted by moments). Every statistic is a
    Spark aggregate; only the four fitted numbers are scalar subqueries.
    """
    dated = sales.where(F.col("invoice_ts").isNotNull())
    as_of = F.to_date(dated.agg(F.max("invoice_ts")).scalar())
    invoices = dated.groupBy("customer_id", "invoice_no").agg(
        F.sum("line_amount").cast("double").alias("value"), F.min("invoice_ts").alias("ts")
    )
    customers = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.var_samp("value").alias("var_value"),
        F.min("ts").alias("first_ts"),
    ).select(
        "*",
        (F.col("n") - 1).alias("repeats"),
        F.greatest(F.datediff(as_of, F.to_date("first_ts")), F.lit(1)).cast("double").alias("exposure"),
    )
    # Several fitted statistics and the scoring read the customers: materialise them once.
    checkpoint_root(sales.sparkSession)
    customers = customers.checkpoint(eager=True)
    rate_stats = customers.agg(
        (F.sum("repeats") / F.sum("exposure")).alias("mu"),
        F.var_samp(F.col("repeats") / F.col("exposure")).alias("v_obs"),
        F.avg(1.0 / F.col("exposure")).alias("inv_t"),
    )
    mu = rate_stats.select("mu").scalar()
    spread = rate_stats.select(
        F.greatest(F.col("v_obs") - F.col("mu") * F.col("inv_t"), F.col("mu") * F.col("mu") * 1e-3)
    ).scalar()
    shape, scale_rate = mu * mu / spread, mu / spread
    value_stats = customers.agg(
        F.avg("mean_value").alias("grand"),
        F.avg("var_value").alias("within"),
        F.var_samp("mean_value").alias("between_obs"),
        F.avg(1.0 / F.col("n")).alias("inv_n"),
    )
    grand = value_stats.select("grand").scalar()
    within = value_stats.select(F.coalesce("within", F.lit(0.0))).scalar()
    between = value_stats.select(
        F.greatest(
            F.col("between_obs") - F.coalesce(F.col("within"), F.lit(0.0)) * F.col("inv_n"), F.lit(1e-9)
        )
    ).scalar()
    weight = F.col("n") * between / (F.col("n") * between + within)
    expected_purchases = F.lit(float(horizon_days)) * (shape + F.col("repeats")) / (
        scale_rate + F.col("exposure")
    )
    expected_value = weight * F.col("mean_value") + (1 - weight) * grand
    return customers.select(
        "customer_id",
        F.col("n").alias("invoices"),
        F.col("exposure").cast("int").alias("tenure_days"),
        expected_purchases.alias("expected_purchases"),
        expected_value.cast("decimal(38,2)").alias("expected_invoice_value"),
        (expected_purchases * expected_value).cast("decimal(38,2)").alias("expected_spend"),
    )
