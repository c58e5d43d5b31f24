"""Models trained on historical submissions and issues to help staff prioritize reviews.

Each job trains on earlier years and scores a later one, returning the actual value (where known)
alongside the prediction for evaluation. Training data is aggregated before fitting, so iterative
solvers never scan the full tables.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    arrays_overlap,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    get,
    lag,
    least,
    lit,
    log,
    log1p,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    rint,
    row_number,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from formcheck.operators.matching import connected_components
from formcheck.operators.uploads import get_latest_upload
from formcheck.plans.issues import with_message_templates
from formcheck.plans.tuning import yearly_changes_by_mode, distinct_service_issues
from formcheck.sources.folders import ensure_checkpoint_dir
from formcheck.sources.forms import ANNUAL_REPORT_KEY, CLOSED_YEAR, OPEN_YEAR
from formcheck.sources.tables import read_table

# Issues are raised at thresholds, so the risk model encodes changes as threshold indicators.
CHANGE_BIN_EDGES = (0.0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.6)

LONG_TRAIL_COMMENTS = 4
# Prior strengths that shrink the effects of rare checks and reporters towards the mean.
CHECK_PRIOR_ISSUES = 3
REPORTER_PRIOR_PRECISION = 1.5

# A historical speed that differs from its mode's median by this factor is treated as a typo.
PLAUSIBLE_SPEED_FACTOR = 3
SPEED_PRIOR_YEARS = 0.1

# Matches a value in braces, including an unclosed one at the end of a truncated message.
BRACED_VALUE = r"\{[^{}]*+(?:\}|\z)"
WORD = r"\p{L}+"
# A template's id, check id and ranking key (most issues first, ties broken by earliest issue id).
TEMPLATE_KEYS = ["node", "issue_check_id", "standing"]
# A sentence seen after this many distinct opening sentences is boilerplate, e.g. "Please explain."
BOILERPLATE_MIN_PREFIXES = 3
SAME_CHECK_OVERLAP = 0.5
OTHER_CHECK_SIMILARITY = 0.8
# Target templates per salt bucket when self-joining a block of templates that share a word.
SLICE_WORDINGS = 500


def predict_flagged_organizations(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Predict the probability that the regulator flags an organization's service data for a year.

    Fits a logistic regression on the previous year's issues, using the largest changes in cost per
    hour, miles and miles per vehicle as features.
    """
    ensure_checkpoint_dir(spark)
    in_scope = col("fiscal_year").between(year - 2, year)
    service = read_table(spark, data_dir, "service_data").filter(in_scope)
    expenses = read_table(spark, data_dir, "expenses_by_mode").filter(in_scope)
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")

    mode_keys = [*ANNUAL_REPORT_KEY, "mode_name"]
    report_keys = ["organization", "report_year"]
    costs = (
        get_latest_upload(expenses, ANNUAL_REPORT_KEY)
        .filter(col("operating_capital") == "Operating")
        .groupBy(*mode_keys)
        .agg(F.min("total_annual_expenses_by_mode").alias("cost"))
    )
    measures = (
        get_latest_upload(service, ANNUAL_REPORT_KEY)
        .groupBy(*mode_keys)
        .agg(
            *[F.min(name).alias(name) for name in ("annual_vrm", "annual_vrh", "vomx")]
        )
        .join(costs, mode_keys, "left")
    )
    metrics = {
        "cost_per_hr": try_divide("cost", "annual_vrh"),
        "annual_vrm": col("annual_vrm"),
        "miles_per_veh": try_divide("annual_vrm", "vomx"),
    }
    # A null change sets no indicator, not even the one for the 0 threshold.
    indicators = [
        when(F.max(name) >= edge, 1.0).otherwise(0.0)
        for name in metrics
        for edge in CHANGE_BIN_EDGES
    ]
    org_window = Window.partitionBy("organization").orderBy("report_year")
    labels = (
        distinct_service_issues(issues).select(*report_keys, "was_flagged").distinct()
    )
    examples = (
        yearly_changes_by_mode(measures, metrics)
        .groupBy(*report_keys)
        .agg(array(*indicators).alias("steps"))
        .withColumn("year_before", lag("report_year").over(org_window))
        .filter(col("year_before") == col("report_year") - 1)
        .join(labels, report_keys, "left")
        .fillna({"was_flagged": False})
        .checkpoint()
    )

    training = (
        examples.filter(col("report_year") == year - 1)
        .groupBy("steps", col("was_flagged").cast("double").alias("label"))
        .count()
        .withColumn("features", array_to_vector("steps"))
        .checkpoint()
    )
    to_score = examples.filter(col("report_year") == year)
    if training.isEmpty():
        return to_score.select("organization", lit(0.5).alias("risk"), "was_flagged")
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=1e-4
    )
    model = regression.fit(training)
    # Apply the coefficients manually: model.transform would serialize the session to the tasks via
    # the training summary, and a session that has observed any metrics is not serializable.
    terms = zip_with(
        "steps", lit(model.coefficients.toArray().tolist()), lambda x, w: x * w
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, x: acc + x)
    return to_score.select(
        "organization", (1 / (1 + exp(-log_odds))).alias("risk"), "was_flagged"
    )


def predict_long_comment_trail(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Predict the probability that each issue in a year takes four or more comments to resolve.

    The log-odds are the check's log-odds plus a reporter effect, estimated from the previous two
    years. Both are computed with aggregations, so the model scales to any number of reporters.
    """
    ensure_checkpoint_dir(spark)
    issues = with_message_templates(spark.read.parquet(f"{data_dir}/issue_log.parquet"))
    issues = issues.withColumn("was_long", col("n_comments") >= LONG_TRAIL_COMMENTS)

    history = (
        issues.filter(col("report_year").between(year - 2, year - 1))
        .groupBy("issue_check_id", "reporter")
        .agg(count("was_long").alias("n"), count_if("was_long").alias("n_long"))
        .checkpoint()
    )
    (base_rate,) = (
        history.agg((F.sum("n_long") + 1) / (F.sum("n") + 2)).fillna(0.5).first()
    )
    prior_long = CHECK_PRIOR_ISSUES * base_rate
    smoothed_rate = (F.sum("n_long") + prior_long) / (F.sum("n") + CHECK_PRIOR_ISSUES)
    check_rates = history.groupBy(col("issue_check_id").alias("check")).agg(
        smoothed_rate.alias("rate")
    )

    # Null-safe joins give null checks and reporters their own effects and let skewed keys be split.
    same_check = col("issue_check_id").eqNullSafe(col("check"))
    same_reporter = col("reporter").eqNullSafe(col("agency"))
    # One Newton step of a penalized logistic regression: the residual (observed long trails minus
    # those expected from the reporter's checks) divided by its variance.
    n = col("n")
    rate = coalesce("rate", lit(base_rate))
    residual = F.sum(col("n_long") - n * rate)
    variance = F.sum(n * rate * (1 - rate))
    reporter_effects = (
        history.join(check_rates, same_check)
        .groupBy(col("reporter").alias("agency"))
        .agg((residual / (variance + REPORTER_PRIOR_PRECISION)).alias("effect"))
    )

    log_odds = log(rate / (1 - rate)) + coalesce("effect", lit(0.0))
    return (
        issues.filter(col("report_year") == year)
        .join(check_rates, same_check, "left")
        .join(reporter_effects, same_reporter, "left")
        .select("issue_id", (1 / (1 + exp(-log_odds))).alias("risk"), "was_long")
    )


def estimate_missing_hours(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Estimate each service line's revenue hours for a year from its miles and predicted speed.

    The predicted speed is the mode's median, adjusted by the organization's deviation from that
    median in earlier years.
    """
    ensure_checkpoint_dir(spark)
    service = read_table(spark, data_dir, "service_data")
    service_lines = (
        get_latest_upload(service.filter(col("fiscal_year") <= year), ANNUAL_REPORT_KEY)
        .filter(col("annual_vrm") > 0)
        .groupBy(
            col("organization_legal_name").alias("organization"),
            "fiscal_year",
            "mode_name",
        )
        .agg(
            F.min("annual_vrm").alias("annual_vrm"),
            F.min("annual_vrh").alias("reported_vrh"),
        )
        .checkpoint()
    )

    is_training = (col("fiscal_year") < year) & (col("reported_vrh") > 0)
    log_speed = when(is_training, log(col("annual_vrm") / col("reported_vrh")))
    # Rounding to 1% leaves only a few hundred distinct speeds, keeping the median's buffer small.
    median = F.median(rint(log_speed * 100) / 100)
    (overall_median,) = service_lines.agg(coalesce(median, lit(0.0))).first()
    mode_medians = service_lines.groupBy(col("mode_name").alias("mode")).agg(
        coalesce(median, lit(overall_median)).alias("mode_median")
    )

    # Each window partition has one row per year.
    window = Window.partitionBy("organization", "mode_name").orderBy("fiscal_year")
    deviation = log_speed - col("mode_median")
    inlier = when(F.abs(deviation) < math.log(PLAUSIBLE_SPEED_FACTOR), deviation)
    org_effect = F.sum(inlier).over(window) / (
        count(inlier).over(window) + SPEED_PRIOR_YEARS
    )
    speed = exp(col("mode_median") + coalesce(org_effect, lit(0.0)))
    return (
        service_lines.join(mode_medians, col("mode_name").eqNullSafe(col("mode")))
        .withColumn("estimated_vrh", col("annual_vrm") / speed)
        .filter(col("fiscal_year") == year)
        .select(
            "organization", "mode_name", "annual_vrm", "reported_vrh", "estimated_vrh"
        )
    )


def classify_unlabelled_issues(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Predict check ids for unlabelled issues, and for all issues in ``year`` as a holdout set.

    Trains naive Bayes on unigrams and bigrams from the previous two years. Terms are IDF-weighted
    so that a new closing phrase does not outweigh the topic, and classes are balanced so that
    frequent checks do not dominate rare ones. The model is a DataFrame of checks and terms, so
    the vocabulary size is not capped. Messages with no known terms fall back to the most
    frequent check.
    """
    ensure_checkpoint_dir(spark)
    normalized_text = lower(regexp_replace("description", BRACED_VALUE, " "))
    issues = (
        spark.read.parquet(f"{data_dir}/issue_log.parquet")
        .filter(col("description").isNotNull())
        .withColumn("words", regexp_extract_all(normalized_text, lit(WORD), 0))
    )
    bigrams = zip_with(
        array_prepend("words", "^"),
        array_append("words", "$"),
        lambda first, second: concat_ws(" ", first, second),
    )
    term = explode(array_union("words", bigrams)).alias("term")

    training = (
        issues.filter(col("report_year").between(year - 2, year - 1))
        .filter(col("issue_check_id").isNotNull())
        .groupBy("issue_check_id", "words")
        .count()
    )
    check_totals = training.groupBy(col("issue_check_id").alias("check")).agg(
        F.sum("count").alias("check_total")
    )
    training = (
        training.join(check_totals, col("issue_check_id").eqNullSafe(col("check")))
        .select("check", "check_total", "words", "count")
        .checkpoint()
    )
    most_frequent_check = F.max(struct("check_total", "check"))["check"]
    n_templates, fallback_check = training.agg(count("*"), most_frequent_check).first()

    term_stats = (
        training.select(
            "check", (col("count") / col("check_total")).alias("share"), term
        )
        .groupBy("check", col("term").alias("learned"))
        .agg(F.sum("share").alias("share"), count("*").alias("n_wordings"))
        .checkpoint()
    )
    vocabulary = term_stats.groupBy(col("learned").alias("term")).agg(
        log((n_templates + 1) / (F.sum("n_wordings") + 1)).alias("idf")
    )
    # Null-safe join keys let AQE split partitions skewed by terms found in nearly every message.
    same_term = col("term").eqNullSafe(col("learned"))
    model = term_stats.join(vocabulary, same_term).select(
        "check", "learned", "idf", (col("share") * col("idf")).alias("mass")
    )
    smoothed_totals = model.groupBy(col("check").alias("owner")).agg(
        (F.sum("mass") + vocabulary.count()).alias("total")
    )

    to_score = (
        issues.filter((col("report_year") == year) | col("issue_check_id").isNull())
        .select("issue_id", "issue_check_id", "words")
        .withColumn("wording", sha1(array_join("words", " ")))
        .checkpoint()
    )
    # Score each distinct template once, against only the checks that share a term with it.
    terms = to_score.dropDuplicates(["wording"]).select(
        col("wording").alias("scored"), term
    )
    weighted_lengths = (
        terms.join(vocabulary.withColumnRenamed("term", "learned"), same_term)
        .groupBy("scored")
        .agg(F.sum("idf").alias("length"))
    )
    log_likelihood = F.round(col("evidence") - col("length") * log("total"), 9)
    predictions = (
        terms.join(model, same_term)
        .groupBy("scored", "check")
        .agg(F.sum(col("idf") * log1p("mass")).alias("evidence"))
        .join(smoothed_totals, col("check").eqNullSafe(col("owner")))
        .join(weighted_lengths, "scored")
        .groupBy("scored")
        .agg(max_by("check", struct(log_likelihood, "check")).alias("check"))
    )
    return to_score.join(
        predictions, col("wording").eqNullSafe(col("scored")), "left"
    ).select(
        "issue_id",
        coalesce("check", lit(fallback_check)).alias("predicted_check_id"),
        col("issue_check_id").alias("actual_check_id"),
    )


def group_reworded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate message templates across years and check ids.

    Returns one row per check id and ``template`` (the description with braced values masked).
    ``group_id`` is the group's earliest issue id, ``group_message`` its most frequent template, and
    ``group_issues`` the total issue count across its templates.

    Templates are compared on IDF-weighted words, excluding boilerplate. Two templates of the same
    check are linked if they overlap by at least half; across checks they must be nearly identical.
    """
    ensure_checkpoint_dir(spark)
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    templates = (
        issues.filter(col("description").isNotNull())
        .withColumn("template", regexp_replace("description", BRACED_VALUE, "{}"))
        .groupBy("issue_check_id", "template")
        .agg(
            F.min("issue_id").alias("node"),
            count("*").alias("n_issues"),
            F.min("report_year").alias("first_year"),
            F.max("report_year").alias("last_year"),
        )
        .withColumn("standing", struct("n_issues", (-col("node")).alias("seniority")))
        .checkpoint()
    )
    words = _extract_content_words(templates).checkpoint()
    edges = _link_similar_templates(words, templates.count())

    grouped = templates.join(connected_components(edges), "node", "left")
    grouped = grouped.withColumn("group_id", coalesce("root", "node"))
    group_stats = grouped.groupBy(col("group_id").alias("group")).agg(
        max_by("template", "standing").alias("group_message"),
        count("*").alias("group_wordings"),
        F.sum("n_issues").alias("group_issues"),
    )
    return grouped.join(group_stats, col("group_id").eqNullSafe(col("group"))).select(
        "group_id",
        "group_message",
        "group_wordings",
        "group_issues",
        "issue_check_id",
        "template",
        "n_issues",
        "first_year",
        "last_year",
    )


def _extract_content_words(templates: DataFrame) -> DataFrame:
    """Return the distinct words of each template, excluding boilerplate sentences."""
    # Complete truncated messages from their check's most frequent template.
    top_templates = (
        templates.filter(col("issue_check_id").isNotNull())
        .groupBy(col("issue_check_id").alias("check"))
        .agg(max_by("template", "standing").alias("usual"))
    )
    template = col("template")
    completed = when(col("usual").startswith(template), col("usual")).otherwise(
        template
    )
    sentences = (
        templates.join(
            top_templates, col("issue_check_id").eqNullSafe(col("check")), "left"
        )
        .withColumn("sentences", split(lower(completed), r"(?<=[.?!])\s+"))
        .withColumn("opening", get("sentences", 0))
        .select(*TEMPLATE_KEYS, "opening", explode("sentences").alias("text"))
    )
    is_not_opening = col("text") != col("opening")
    boilerplate = (
        sentences.filter(is_not_opening)
        .groupBy(col("text").alias("phrase"))
        .agg(count_distinct("opening").alias("n_openings"))
        .filter(col("n_openings") >= BOILERPLATE_MIN_PREFIXES)
    )
    is_boilerplate = col("text").eqNullSafe(col("phrase")) & is_not_opening
    return (
        sentences.join(boilerplate, is_boilerplate, "left_anti")
        .select(
            *TEMPLATE_KEYS,
            explode(regexp_extract_all("text", lit(WORD), 0)).alias("word"),
        )
        .distinct()
    )


def _link_similar_templates(words: DataFrame, n_templates: int) -> DataFrame:
    """Return edges that connect every pair of similar templates, directly or transitively.

    Uses prefix filtering. With words sorted rarest first, two templates can share at most the
    weight remaining from their first common word onwards. Templates are therefore blocked by word
    and compared only if that word occurs early enough. Those that match the block's leader (its
    most frequent template) are connected through it; only the rest need further comparison. Each
    such pair is generated only at its first common word, and only if enough weight remains.
    """
    weights = words.groupBy(col("word").alias("term")).agg(
        F.pow(log1p(n_templates / count("*")), 2).alias("weight")
    )
    node_window = Window.partitionBy("node")
    remaining_weight = F.sum("weight").over(node_window.orderBy("weight", "word")) * (
        1 + 1e-9
    )
    weighted_words = (
        words.join(weights, col("word").eqNullSafe(col("term")))
        .withColumns(
            {"left": remaining_weight, "mass": F.sum("weight").over(node_window)}
        )
        .withColumn(
            "n_commoner", row_number().over(node_window.orderBy("weight", "word")) - 1
        )
        .checkpoint()
    )
    bags = weighted_words.groupBy("node", "issue_check_id").agg(
        sort_array(collect_list(struct("weight", "word"))).alias("words"),
        F.max("mass").alias("mass"),
    )

    def compare_pairs(pairs: DataFrame) -> DataFrame:
        shared_words = array_intersect("a_words", "b_words")
        shared_weight = aggregate(
            shared_words, lit(0.0), lambda acc, x: acc + x["weight"]
        )
        overlap = shared_weight / least("a_mass", "b_mass")
        jaccard = shared_weight / (col("a_mass") + col("b_mass") - shared_weight)
        is_match = (jaccard >= OTHER_CHECK_SIMILARITY) | (
            (col("a_check") == col("b_check")) & (overlap >= SAME_CHECK_OVERLAP)
        )
        joined = pairs
        for side in "ab":
            side_bags = bags.toDF(
                *(f"{side}_{name}" for name in ("node", "check", "words", "mass"))
            )
            joined = joined.join(side_bags, col(side).eqNullSafe(col(f"{side}_node")))
        return joined.select(
            *pairs.columns, is_match.eqNullSafe(True).alias("is_linked")
        )

    check_id = col("issue_check_id")
    remaining_ratio = col("left") / col("mass")
    block_scopes = array(
        when(remaining_ratio >= OTHER_CHECK_SIMILARITY, False),
        when(check_id.isNotNull(), True),
    )
    members = (
        weighted_words.withColumn("in_check", explode(array_compact(block_scopes)))
        .withColumn(
            "block", xxhash64("word", "in_check", when(col("in_check"), check_id))
        )
        .withColumnRenamed("node", "a")
    )
    leaders = (
        members.groupBy(col("block").alias("led_block"))
        .agg(
            max_by("a", "standing").alias("b"),
            F.max(remaining_ratio).alias("most_left"),
        )
        .filter(col("most_left") >= SAME_CHECK_OVERLAP)
    )
    leader_pairs = members.join(leaders, col("block").eqNullSafe(col("led_block")))
    leader_pairs = compare_pairs(
        leader_pairs.select("block", "in_check", "a", "left", "n_commoner", "b")
    ).checkpoint()
    edges = leader_pairs.select("a", "b", "is_linked").unionByName(
        compare_pairs(_further_pairs(leader_pairs, bags))
    )
    return edges.filter(col("is_linked")).select("a", "b")


def _further_pairs(led: DataFrame, bags: DataFrame) -> DataFrame:
    """Return unique candidate pairs where at least one template does not match its block leader."""
    unresolved_blocks = (
        led.groupBy(col("block").alias("own_block"))
        .agg(ceil(count("*") / SLICE_WORDINGS), bool_and("is_linked"))
        .toDF("own_block", "n_slices", "is_settled")
        .filter(~col("is_settled"))
    )
    rarer_words = F.slice("words.word", col("n_commoner") + 2, size("words"))
    members = (
        led.join(unresolved_blocks, col("block").eqNullSafe(col("own_block")))
        .join(bags, col("a") == col("node"))
        .withColumn("rarer_words", transform(rarer_words, lambda word: xxhash64(word)))
        .drop("a", "b", "words")
        .checkpoint()
    )
    all_salts = explode(sequence(lit(0), col("n_slices") - 1))
    unmatched = (
        members.filter(~col("is_linked")).withColumn("slice", all_salts).alias("x")
    )
    salted_members = members.withColumn(
        "slice", pmod(xxhash64("node"), "n_slices")
    ).alias("y")

    same_check = (col("x.issue_check_id") == col("y.issue_check_id")).eqNullSafe(True)
    min_shared_ratio = OTHER_CHECK_SIMILARITY / (1 + OTHER_CHECK_SIMILARITY)
    min_weight = when(
        same_check, SAME_CHECK_OVERLAP * least("x.mass", "y.mass")
    ).otherwise(min_shared_ratio * (col("x.mass") + col("y.mass")))
    return (
        unmatched.join(salted_members.hint("merge"), ["block", "slice"])
        .filter(col("y.is_linked") | (col("x.node") < col("y.node")))
        .filter(
            (same_check == col("x.in_check"))
            & (least("x.left", "y.left") >= min_weight)
        )
        .filter(~arrays_overlap("x.rarer_words", "y.rarer_words"))
        .select(col("x.node").alias("a"), col("y.node").alias("b"))
    )
