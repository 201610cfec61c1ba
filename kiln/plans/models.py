"""Model jobs over points, ratings, baskets, sequences and crawl text."""

from __future__ import annotations

import functools
import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.random import uniform
from kiln.functions.text import ws_tokens
from kiln.operators import models as ops
from kiln.operators import prepare
from kiln.operators.tuning import tune_elastic_net
from kiln.plans.mlprep import categorical_arities
from kiln.plans.points import BINARY_POSITIONS, N_FEATURES, points, rating_splits, ratings
from kiln.plans.weblog import crawl
from kiln.sources import generate
from kiln.sources.tables import read_table, store_table


def _coefficients(spark, model) -> DataFrame:
    return ops.coefficient_rows(spark, model.intercept, model.coefficients)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of target on the features, with an intercept."""
    return _coefficients(spark, ops.linear_regression(points(spark, data_dir), "features", "target"))


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with an L2 penalty of 0.1."""
    return _coefficients(spark, ops.linear_regression(points(spark, data_dir), "features", "target", l2=0.1))


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with an L1 penalty of 0.1."""
    return _coefficients(spark, ops.linear_regression(points(spark, data_dir), "features", "target", l1=0.1))


def _by_mix(spark, fit, strength: float) -> DataFrame:
    out = None
    for mix in (0.0, 1.0):
        rows = _coefficients(spark, fit(l1=strength * mix, l2=strength * (1 - mix)))
        rows = rows.select(F.lit(mix).alias("mix"), "term", "coefficient")
        out = rows if out is None else out.unionByName(rows)
    return out


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with an elastic-net penalty of 0.01 at mixing 0 and 1."""
    p = points(spark, data_dir)
    return _by_mix(spark, lambda **kw: ops.linear_regression(p, "features", "target", **kw), 0.01)


def tuned_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each elastic-net penalty in five-fold cross-validation; the best one's fit is stored as ``tuned_coefficients``."""
    tried, best, model = tune_elastic_net(points(spark, data_dir), "features", "target", F.pmod("point_id", F.lit(5)),
                                          strengths=[0.001, 0.01, 0.1, 1.0], mixes=[0.0, 1.0])
    rows = ops.coefficient_rows(spark, model[0], model[1:]) if model is not None else spark.createDataFrame([], "term string, coefficient double")
    store_table(rows, "tuned_coefficients")
    return spark.createDataFrame([(*candidate, i == best) for i, candidate in enumerate(tried)],
                                 "strength double, mix double, n long, rmse double, chosen boolean")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression of the label with an L2 penalty of 0.1."""
    return _coefficients(spark, ops.logistic_regression(points(spark, data_dir), "features", "label", l2=0.1))


def elastic_net_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression with an elastic-net penalty of 0.01 at mixing 0 and 1."""
    p = points(spark, data_dir)
    return _by_mix(spark, lambda **kw: ops.logistic_regression(p, "features", "label", **kw), 0.01)


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM: hinge loss with an L2 penalty of 0.1."""
    return _coefficients(spark, ops.linear_svm(points(spark, data_dir), "features", "label", l2=0.1))


def linear_svm_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM with an L1 penalty of 0.1, which sets the weights of weak features to 0."""
    return _coefficients(spark, ops.linear_svm(points(spark, data_dir), "features", "label", l1=0.1))


def _indexed(df: DataFrame) -> tuple[DataFrame, list[float]]:
    """Rows with a label and its index, and the labels in that order, one per class of the model."""
    rows = prepare.reindex_labels(df.where(F.col("label").isNotNull()))[0]
    return rows, [r[0] for r in rows.select("label").distinct().orderBy("label").collect()]


def _abs_points(spark, data_dir) -> DataFrame:
    return points(spark, data_dir).withColumn("features", F.transform("features", lambda x: F.abs(x)))


def naive_bayes_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on absolute feature values, smoothing 1: log priors and likelihoods."""
    p, labels = _indexed(_abs_points(spark, data_dir))
    model = ops.naive_bayes(p, "features", "label_index", len(labels), "multinomial", 1.0)
    return ops.naive_bayes_rows(spark, model, labels, list(range(N_FEATURES)))


def _binary_points(spark, data_dir) -> DataFrame:
    p = points(spark, data_dir)
    sub = F.slice("features", 1, len(BINARY_POSITIONS))
    ok = F.forall(sub, lambda x: (x == 0.0) | (x == 1.0))
    return p.withColumn("features", sub).where(ok)


def naive_bayes_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on the four binary positions, smoothing 1."""
    p, labels = _indexed(_binary_points(spark, data_dir))
    model = ops.naive_bayes(p, "features", "label_index", len(labels), "bernoulli", 1.0)
    return ops.naive_bayes_rows(spark, model, labels, BINARY_POSITIONS)


def naive_bayes_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy, in percent, of multinomial naive Bayes."""
    p, labels = _indexed(_abs_points(spark, data_dir))
    model = ops.naive_bayes(p, "features", "label_index", len(labels), "multinomial", 1.0)
    scored = model.transform(p.select(array_to_vector("features").alias("_f"), F.col("label_index").alias("_y")))
    return ops.accuracy(scored, "prediction", "_y")


def linear_regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared training error of the least-squares fit."""
    p = points(spark, data_dir).where(F.col("target").isNotNull())
    model = ops.linear_regression(p, "features", "target")
    scored = model.transform(p.select(array_to_vector("features").alias("_f"), F.col("target").alias("_y")))
    return ops.rmse(scored, "prediction", "_y")


def _split_errors(scored: DataFrame, model: str, label: str, metric: str) -> list[DataFrame]:
    """One row per split: how far ``prediction`` is from ``label``."""
    measure = {"rmse": ops.rmse, "accuracy": ops.accuracy}[metric]
    return [measure(scored.where(F.col("split") == split), "prediction", label)
            .select(F.lit(model).alias("model"), F.lit(split).alias("split"), "n", F.lit(metric).alias("metric"),
                    F.col(metric).alias("value")) for split in ("train", "test")]


def model_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test error of the linear, logistic, support-vector and naive Bayes models.

    Each model is fitted to the training rows alone.
    """
    def score(model):
        weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
        return prepare.dot(F.col("features"), weights) + F.lit(float(model.intercept))

    p = prepare.train_test_split(points(spark, data_dir), "point_id")
    train = F.col("split") == "train"
    rows = p.where(F.col("target").isNotNull())
    model = ops.linear_regression(rows.where(train), "features", "target")
    out = _split_errors(rows.withColumn("prediction", score(model)), "linear_regression", "target", "rmse")
    rows = p.where(F.col("label").isNotNull())
    for name, fit in (("logistic_regression", ops.logistic_regression), ("linear_svm", ops.linear_svm)):
        model = fit(rows.where(train), "features", "label", l2=0.1)
        out += _split_errors(rows.withColumn("prediction", (score(model) > 0).cast("double")), name, "label", "accuracy")
    for kind, source in (("multinomial", _abs_points), ("bernoulli", _binary_points)):
        rows = prepare.train_test_split(source(spark, data_dir), "point_id").where(F.col("label").isNotNull())
        known, labels = _indexed(rows.where(train))
        model = ops.naive_bayes(known, "features", "label_index", len(labels), kind, 1.0)
        classes = F.array(*[F.lit(v) for v in labels])
        scored = model.transform(rows.withColumn("_f", array_to_vector("features")))
        scored = scored.withColumn("prediction", F.get(classes, F.col("prediction").cast("int")))
        out += _split_errors(scored, f"naive_bayes_{kind}", "label", "accuracy")
    return functools.reduce(DataFrame.unionByName, out)


def unpenalized_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression and linear SVM of the label without a penalty on the weights."""
    p = points(spark, data_dir)
    fits = {"hinge": ops.linear_svm(p, "features", "label", l2=0.0, width=1e-4),
            "logistic": ops.logistic_regression(p, "features", "label")}
    return functools.reduce(DataFrame.unionByName, [
        _coefficients(spark, model).select(F.lit(loss).alias("loss"), "term", "coefficient")
        for loss, model in fits.items()])


TREE_SCHEMA = ("model string, task string, trees int, n_train bigint, n_test bigint, metric string, "
               "train_value double, test_value double, nodes int")


def _tree_job(spark, data_dir, kind: str, tasks: list[str], tree_counts: list[int]) -> DataFrame:
    p = points(spark, data_dir)
    arities = categorical_arities(p)
    tagged = prepare.mark_categorical(p, "features", arities, N_FEATURES)
    split = prepare.train_test_split(tagged, "point_id")
    rows = []
    for task in tasks:
        label = "target" if task == "regression" else "label"
        data = split.where(F.col(label).isNotNull())
        train, test = data.where("split = 'train'").cache(), data.where("split = 'test'")
        for trees in tree_counts:
            model = ops.fit_trees(train, "features_vec", label, kind, task, trees=trees)
            metric = ops.rmse if task == "regression" else ops.accuracy
            tr = metric(model.transform(train), "prediction", label).first()
            te = metric(model.transform(test), "prediction", label).first()
            nodes = sum(t.numNodes for t in model.trees) if hasattr(model, "trees") else model.numNodes
            name = "rmse" if task == "regression" else "accuracy"
            rows.append((kind, task, trees, tr["n"], te["n"], name, tr[name], te[name], nodes))
        train.unpersist()
    return spark.createDataFrame(rows, TREE_SCHEMA)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 decision trees, a regressor on target and a classifier on label, with their errors."""
    return _tree_job(spark, data_dir, "tree", ["regression", "classification"], [1])


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest regressors of 1 and 10 trees on target."""
    return _tree_job(spark, data_dir, "forest", ["regression"], [1, 10])


def random_forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest classifiers of 1 and 10 trees on label."""
    return _tree_job(spark, data_dir, "forest", ["classification"], [1, 10])


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted regression trees (1 and 10 rounds) on target."""
    return _tree_job(spark, data_dir, "gbt", ["regression"], [1, 10])


def gbt_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted classification trees (1 and 10 rounds) on label."""
    return _tree_job(spark, data_dir, "gbt", ["classification"], [1, 10])


def _latest(rated: DataFrame) -> DataFrame:
    """Of each user and item the newest rating, of equally new ones the highest."""
    return rated.groupBy("user_id", "item_id").agg(F.max_by("rating", F.struct("rated_at", "rating")).alias("rating"))


def _rating_sets(spark, data_dir, implicit: bool):
    """Training and test ratings: of each user and item the newest one, of equally new ones the highest."""
    train, test = [_latest(df) for df in rating_splits(spark, data_dir)]
    if implicit:
        train = train.withColumn("rating", (F.col("rating") >= 3.0).cast("double"))
        test = test.withColumn("rating", (F.col("rating") >= 3.0).cast("double"))
    train = prepare.prune_train_pairs(train, test, ["user_id", "item_id"])
    test = prepare.prune_cold_start(test, train, "user_id", "item_id")
    return train, test


def als_recommendations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The best items for every user and the best users for every item, by predicted rating."""
    model = ops.als(_latest(ratings(spark, data_dir).where(F.col("rating").isNotNull())), "user_id", "item_id", "rating")

    users, items = model.userFactors, model.itemFactors
    return functools.reduce(DataFrame.unionByName, [
        ops.best_matches(asking, offered, top).select(F.lit(side).alias("side"), "id", "position", "match_id", "score")
        for side, asking, offered in (("user", users, items), ("item", items, users))])


def als_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS rank 10, L2 0.1, 10 iterations on ratings before the cutoff; error on later ratings."""
    train, test = _rating_sets(spark, data_dir, implicit=False)
    return ops.als_holdout_error(train, test, "user_id", "item_id", "rating")


def als_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS on liked (rating of 3 or more) preferences; clamped error on later ratings."""
    train, test = _rating_sets(spark, data_dir, implicit=True)
    return ops.als_holdout_error(train, test, "user_id", "item_id", "rating", implicit=True)


def kmeans(spark: SparkSession, data_dir: str, k: int = 20, iterations: int = 20) -> DataFrame:
    """K-means with 20 centers; root mean squared distance of all points to their nearest center."""
    p = points(spark, data_dir)
    model = ops.kmeans(p, "features", k, iterations)
    err = ops.kmeans_error(p, "features", model)
    return err.select(F.lit(len(model.clusterCenters())).alias("k"), F.lit(iterations).alias("iterations"),
                      "n", "rmse")


def gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 20, iterations: int = 20) -> DataFrame:
    """Gaussian mixture of 20 full-covariance components: weight and mean of each."""
    model = ops.gaussian_mixture(points(spark, data_dir), "features", k, iterations)
    rows = [(i, float(w), [float(x) for x in g.mean.toArray()])
            for i, (w, g) in enumerate(zip(model.weights, model.gaussians))]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>").withColumn(
        "log_likelihood", F.lit(float(model.summary.logLikelihood)))


def _crawl_tokens(spark, data_dir) -> DataFrame:
    return crawl(spark, data_dir).select(ws_tokens(F.lower("line")).alias("tokens"))


def lda_topics(spark: SparkSession, data_dir: str, optimizers: tuple[str, ...] = ("em", "online")) -> DataFrame:
    """Twenty topics over the term counts of crawl lines, the ten top words of each.

    One set of topics per optimizer (expectation maximization and online
    variational Bayes), fitted to the same term counts, 20 iterations each.
    """
    counts, _ = ops.term_counts(_crawl_tokens(spark, data_dir), "tokens")
    found = [ops.lda_topics(counts, k=20, iterations=20, optimizer=o).select(F.lit(o).alias("optimizer"), "*") for o in optimizers]
    return functools.reduce(DataFrame.unionByName, found)


def lda_topics_perplexity(spark: SparkSession, data_dir: str, optimizers: tuple[str, ...] = ("em", "online")) -> DataFrame:
    """How well the topics of each optimizer predict crawl lines they were not fitted to.

    A fifth of the lines is held out, chosen by file and line number.
    """
    lines = crawl(spark, data_dir).select(ws_tokens(F.lower("line")).alias("tokens"),
                                          (uniform(42, F.xxhash64("file", "line_no")) < 0.2).alias("held_out"))
    counts, vocabulary = ops.term_counts(lines.where("not held_out"), "tokens")
    rows = []
    for optimizer in optimizers:
        model = ops.fit_lda(counts, k=20, iterations=20, optimizer=optimizer)
        n_tokens, bound = ops.held_out_fit(model, vocabulary, lines.where("held_out"), "tokens")
        rows.append((optimizer, len(vocabulary), n_tokens, bound, math.exp(-bound / n_tokens) if n_tokens else None))
    return spark.createDataFrame(rows, "optimizer string, n_words long, n_tokens long, log_likelihood double, perplexity double")


def power_iteration_clustering(spark: SparkSession, data_dir: str, rings: int = 5) -> DataFrame:
    """Cluster the vertices of disjoint banded rings, one per ranked page, into ``rings`` groups."""
    n = read_table(spark, data_dir, "rankings").count()
    edges = generate.gen_banded_graph(spark, n, degree=20, rings=rings)
    return ops.power_iteration_clustering(edges, k=rings, iterations=20)


def word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-dimensional vectors of crawl words seen at least 5 times, 3 iterations, seed 0."""
    return ops.word2vec(_crawl_tokens(spark, data_dir), "tokens", size=100, iterations=3,
                        min_count=5, seed=0)


def fp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of the baskets at support 0.01."""
    return ops.fp_growth(read_table(spark, data_dir, "baskets"), "item_ids", 0.01)


def prefix_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sequential patterns at support 0.5, at most 10 items long."""
    return ops.prefix_span(read_table(spark, data_dir, "item_sequences"), "itemsets", 0.5, 10)


WORD2VEC_VOCABULARY_SQL = r"""
SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(lower(line), '\s+')) AS w FROM crawl_lines)
WHERE w <> '' GROUP BY w HAVING count(*) >= 5
"""

NAIVE_BAYES_MULTINOMIAL_SQL = """
WITH p AS (SELECT label, features FROM points WHERE label IS NOT NULL),
n AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM p),
c AS (SELECT label, count(*) AS nc FROM p GROUP BY label),
e AS (SELECT label, generate_subscripts(features, 1) - 1 AS j, abs(unnest(features)) AS x FROM p),
s AS (SELECT label, j, sum(x) AS scj FROM e GROUP BY label, j),
sc AS (SELECT label, sum(scj) AS sc FROM s GROUP BY label)
SELECT c.label, 'prior' AS term, ln((nc + 1) / (n + k)) AS value FROM c, n
UNION ALL
SELECT s.label, 'f' || s.j, ln((scj + 1) / (sc + 24)) FROM s JOIN sc USING (label)
"""

NAIVE_BAYES_BERNOULLI_SQL = """
WITH p AS (SELECT label, features[1:4] AS f FROM points
           WHERE label IS NOT NULL AND list_bool_and(list_transform(features[1:4], lambda x: x = 0 OR x = 1))),
n AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM p),
c AS (SELECT label, count(*) AS nc FROM p GROUP BY label),
e AS (SELECT label, generate_subscripts(f, 1) - 1 AS j, unnest(f) AS x FROM p),
s AS (SELECT label, j, count(*) FILTER (WHERE x = 1) AS ncj FROM e GROUP BY label, j)
SELECT c.label, 'prior' AS term, ln((nc + 1) / (n + k)) AS value FROM c, n
UNION ALL
SELECT s.label, 'f' || s.j, ln((ncj + 1) / (nc + 2)) FROM s JOIN c USING (label)
"""

NAIVE_BAYES_ACCURACY_SQL = f"""
WITH m AS ({NAIVE_BAYES_MULTINOMIAL_SQL}),
p AS (SELECT point_id, label, features FROM points WHERE label IS NOT NULL),
e AS (SELECT point_id, 'f' || (generate_subscripts(features, 1) - 1) AS term, abs(unnest(features)) AS x FROM p),
sc AS (SELECT e.point_id, m.label AS cls, sum(e.x * m.value) AS s FROM e JOIN m ON e.term = m.term
       GROUP BY e.point_id, m.label),
tot AS (SELECT sc.point_id, sc.cls, sc.s + m.value AS score FROM sc JOIN m ON m.label = sc.cls AND m.term = 'prior'),
pred AS (SELECT point_id, cls FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY score DESC, cls) AS r
                                   FROM tot) WHERE r = 1)
SELECT count(*) AS n, 100.0 * avg(CASE WHEN pred.cls = p.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p JOIN pred USING (point_id)
"""
