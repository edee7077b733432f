"""The trend forecast against numpy's least squares, and k-means segments' basic guarantees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.conform import sales_from_raw
from tillroll.plans.customers import customer_rfm
from tillroll.sources.landed import read_invoice_lines


def test_forecast_matches_a_least_squares_line(spark, tables_dir):
    sales = sales_from_raw(read_invoice_lines(spark, tables_dir)).where("invoice_ts IS NOT NULL")
    monthly = (
        sales.groupBy("country", F.trunc(F.to_date("invoice_ts"), "month").alias("m"))
        .agg(F.sum("line_amount").alias("y"))
        .toPandas()
    )
    latest = monthly["m"].max().year * 12 - 1970 * 12 + monthly["m"].max().month - 1
    forecast = jobs.monthly_revenue_forecast(spark, tables_dir).toPandas()
    for country, group in monthly.groupby("country", dropna=False):
        months = group["m"].map(lambda d: (d.year - 1970) * 12 + d.month - 1)
        span = np.arange(months.min(), latest + 1)
        values = dict(zip(months, group["y"].astype(float)))
        y = np.array([values.get(t, 0.0) for t in span])
        rows = forecast[forecast["country"].isna()] if country is None or country != country else forecast[forecast["country"] == country]
        assert sorted(rows["horizon"]) == [1, 2, 3]
        for _, row in rows.iterrows():
            t = span[-1] + row["horizon"]
            if len(span) == 1:
                want = y[0]
            else:
                slope, intercept = np.polyfit(span.astype(float), y, 1)
                want = intercept + slope * t
            assert abs(float(row["forecast_revenue"]) - max(want, 0.0)) < 0.02, (country, row.to_dict(), list(y))
            assert row["history_months"] == len(span)


def test_segments_cover_every_customer_and_beat_one_cluster(spark, tables_dir):
    segments = jobs.customer_segments_kmeans(spark, tables_dir)
    rfm = customer_rfm(sales_from_raw(read_invoice_lines(spark, tables_dir)))
    assert segments.count() == rfm.count() == segments.select("customer_id").distinct().count()
    assert sorted(r[0] for r in segments.select("segment").distinct().collect()) == [1, 2, 3, 4]
    frame = segments.select(
        "segment",
        F.log1p("recency_days").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.col("monetary").cast("double")).alias("m"),
    ).toPandas()
    x = frame[["r", "f", "m"]].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((x[frame["segment"] == s] - x[frame["segment"] == s].mean(axis=0)) ** 2).sum() for s in range(1, 5))
    assert within < 0.6 * total
    spend = frame.groupby("segment")["m"].mean().tolist()
    assert spend == sorted(spend)


def test_churn_model_ranks_held_out_customers(spark, tables_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from tillroll.plans import modelling

    sales = sales_from_raw(read_invoice_lines(spark, tables_dir))
    training = modelling.churn_training_set(sales).withColumn(
        "fold", F.abs(F.xxhash64("customer_id")) % 5
    )
    model = modelling.fit_churn_model(training.where("fold <> 0"))
    held_out = model.transform(modelling._log_features(training.where("fold = 0")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.6, auc
    scored = jobs.churn_risk_model(spark, tables_dir)
    assert scored.where("churn_risk < 0 OR churn_risk > 1").count() == 0
    assert scored.count() == scored.select("customer_id").distinct().count()


def test_lifetime_value_predicts_held_out_spend(spark, tables_dir):
    import datetime as dt

    from tillroll.plans import modelling

    sales = sales_from_raw(read_invoice_lines(spark, tables_dir)).where("invoice_ts IS NOT NULL")
    latest = sales.agg(F.max("invoice_ts")).first()[0]
    cutoff = latest - dt.timedelta(days=90)
    predicted = modelling.lifetime_value_model(sales.where(F.col("invoice_ts") <= F.lit(cutoff)))
    actual = (
        sales.where(F.col("invoice_ts") > F.lit(cutoff))
        .groupBy("customer_id")
        .agg(F.sum("line_amount").cast("double").alias("actual"))
    )
    frame = (
        predicted.join(actual, "customer_id", "left")
        .select(F.col("expected_spend").cast("double").alias("p"), F.coalesce("actual", F.lit(0.0)).alias("a"))
        .toPandas()
    )
    assert (frame["p"] >= 0).all()
    assert frame["p"].rank().corr(frame["a"].rank()) > 0.3
    assert 0.5 < frame["p"].sum() / frame["a"].sum() < 2.0
    # An expected value is judged by squared error (the median, often zero,
    # minimises absolute error): it must beat predicting no spend for everyone.
    assert ((frame["p"] - frame["a"]) ** 2).mean() < (frame["a"] ** 2).mean()
