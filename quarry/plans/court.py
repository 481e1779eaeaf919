"""Court cases: split a flat export into a star schema, check it, load it,
and summarise outcomes.

The export has one row per decided case with the judge's attributes
repeated on each row; copies of a case (same ``case_id``) count once.  The
star schema is a ``cases`` fact keyed on ``case_id`` plus ``judges`` (on a
generated ``judge_id``) and ``casetype`` dimensions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import category, normalize

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import percent, ratio
from quarry.operators import connected_components, constraint_report, dense_index, drop_copies, flag_violations, stack_by_name
from quarry.session import checkpointed, new_database
from quarry.sources.catalog import append_table, create_table, merge_new_keys, overwrite_table
from quarry.sources.delimited import read_delimited
from quarry.sources.tables import SCHEMAS, read_table

LENGTH_LIMIT = 255
SPELLED_WORD = 5  # characters from which a word may hold a spelling mistake
TRAIT_FEATURES = 1 << 14  # hash slots for judges and the other traits of a case


@dataclass(frozen=True)
class TableRules:
    """Declared columns and constraints of one star table."""

    name: str
    ddl: str
    key: str
    not_null: tuple[str, ...]
    max_length: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.ddl.split(",") if part.strip()[0].isalpha()]


CASES = TableRules(
    "cases",
    "case_id BIGINT NOT NULL, casetype_id BIGINT NOT NULL, case_year BIGINT NOT NULL, "
    "judge_id BIGINT NOT NULL, category_id BIGINT NOT NULL, category_name VARCHAR(255) NOT NULL",
    "case_id",
    ("case_id", "casetype_id", "case_year", "judge_id", "category_id", "category_name"),
    ("category_name",),
)
JUDGES = TableRules(
    "judges",
    "judge_id BIGINT NOT NULL, judge_name VARCHAR(255) NOT NULL, party_name VARCHAR(255) NOT NULL, "
    "gender_name VARCHAR(255) NOT NULL, race_name VARCHAR(255) NOT NULL",
    "judge_id",
    ("judge_id", "judge_name", "party_name", "gender_name", "race_name"),
    ("judge_name", "party_name", "gender_name", "race_name"),
)
CASETYPE = TableRules(
    "casetype",
    "casetype_id BIGINT NOT NULL, casetype_name VARCHAR(255) NOT NULL",
    "casetype_id",
    ("casetype_id", "casetype_name"),
    ("casetype_name",),
)
REJECTS_DDL = "table_name STRING, violations ARRAY<STRING>, row_json STRING"
ROLLUP_DDL = (
    "total_cases BIGINT NOT NULL, party_name VARCHAR(255) NOT NULL, category_name VARCHAR(255) NOT NULL, "
    "num_lib_decisions BIGINT NOT NULL, percent_liberal DOUBLE"
)


def distinct_cases(cases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cases with each ``case_id`` once, projected to ``columns``."""
    return drop_copies(cases, ["case_id"], columns)


def judge_combinations(cases: DataFrame) -> DataFrame:
    """Distinct judge name, party, gender and race combinations with the
    smallest case id of each.  One aggregate over the cases, map-side reduced;
    the result is as small as the judge list."""
    return cases.groupBy("judge_name", "party_name", "gender_name", "race_name").agg(
        F.min("case_id").alias("first_case_id")
    )


def first_cases(combinations: DataFrame) -> DataFrame:
    """``judge_name`` with the smallest case id carrying it, from :func:`judge_combinations`."""
    named = combinations.where(F.col("judge_name").isNotNull())
    return named.groupBy("judge_name").agg(F.min("first_case_id").alias("first_case_id"))


def judge_keys_of(combinations: DataFrame) -> DataFrame:
    """``judge_name, judge_id`` from :func:`judge_combinations`: distinct names
    numbered 0, 1, 2, ... by the smallest case id carrying each name."""
    return dense_index(first_cases(combinations), "first_case_id", "judge_id").select("judge_name", "judge_id")


def continued_keys(combinations: DataFrame, given: DataFrame) -> DataFrame:
    """``given(judge_name, judge_id)`` and the further names of ``combinations``.

    These take the ids not in use, lowest first, by the smallest case id
    carrying each name.  So names numbered by a run that stopped halfway keep
    their ids, and the others get those that the run had meant for them.
    """
    new = checkpointed(first_cases(combinations).join(given, "judge_name", "left_anti"))
    ids = combinations.sparkSession.range(given.count() + new.count()).withColumnRenamed("id", "judge_id")
    free = dense_index(ids.join(given, "judge_id", "left_anti"), "judge_id", "place").select("place", "judge_id")
    numbered = dense_index(new, "first_case_id", "place").join(free, "place")
    return given.select("judge_name", "judge_id").unionByName(numbered.select("judge_name", "judge_id"))


def judge_keys(cases: DataFrame) -> DataFrame:
    """``judge_name, judge_id``: distinct names as stored, numbered 0, 1, 2, ...
    by the smallest ``case_id`` carrying each name."""
    return judge_keys_of(judge_combinations(cases))


class StarSchema:
    """The three star tables of a flat case export, built on first use.

    ``cases``: one row per distinct case row with its ``judge_id``.  Exact
    copies collapse, but rows that share a ``case_id`` with different values
    all stay, so the key check sees them.  ``judges``: every distinct
    combination of id, name, party, gender and race, so a judge recorded
    under two parties gives two rows with one id.  ``casetype``: distinct id
    and name pairs.

    The judge combinations are read from the export once and stored in the
    session's shared checkpoint folder; the judge keys and the judges table
    both come from that small table.  Judges in ``given(judge_name, judge_id)``
    keep their ids.
    """

    def __init__(self, source: DataFrame, given: DataFrame | None = None) -> None:
        self.source = source
        self.given = given

    @cached_property
    def combinations(self) -> DataFrame:
        return checkpointed(judge_combinations(self.source))

    @cached_property
    def keys(self) -> DataFrame:
        return judge_keys_of(self.combinations) if self.given is None else continued_keys(self.combinations, self.given)

    @cached_property
    def cases(self) -> DataFrame:
        return (
            self.source.select("case_id", "casetype_id", "case_year", "judge_name", "category_id", "category_name")
            .distinct()
            .join(self.keys, "judge_name", "left")
            .select("case_id", "casetype_id", "case_year", "judge_id", "category_id", "category_name")
        )

    @cached_property
    def judges(self) -> DataFrame:
        return self.combinations.join(self.keys, "judge_name", "inner").select(
            "judge_id", "judge_name", "party_name", "gender_name", "race_name"
        )

    @cached_property
    def casetype(self) -> DataFrame:
        return self.source.select("casetype_id", "casetype_name").distinct()


def star_schema(cases: DataFrame) -> StarSchema:
    """Split the flat export into the three star tables (not yet checked)."""
    return StarSchema(cases)


def _rules_for(rules: TableRules, df: DataFrame, limit: int) -> DataFrame:
    return constraint_report(
        rules.name, df, key=rules.key, not_null=list(rules.not_null), max_length=list(rules.max_length), limit=limit
    )


def star_constraint_report(star: StarSchema, limit: int = LENGTH_LIMIT) -> DataFrame:
    """Violations of every declared key, not-null and length rule of the three tables."""
    return stack_by_name(
        [_rules_for(CASES, star.cases, limit), _rules_for(JUDGES, star.judges, limit),
         _rules_for(CASETYPE, star.casetype, limit)]
    )


def _checked(rules: TableRules, df: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    flagged = flag_violations(
        df, key=rules.key, not_null=list(rules.not_null), max_length=list(rules.max_length), limit=limit
    )
    # Both the table and the rejects are written from one checked copy.
    flagged = checkpointed(flagged)
    good = flagged.where(F.size("violations") == 0).select(*rules.columns)
    bad = flagged.where(F.size("violations") > 0).select(
        F.lit(rules.name).alias("table_name"), "violations", F.to_json(F.struct(*rules.columns)).alias("row_json")
    )
    return good, bad


def _one_row_per_judge(star: StarSchema, limit: int, loaded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The judges table and its rejects: of each judge's rows that break no
    not-null or length rule, the one with the smallest case id is kept, so that
    every case finds its judge even if the export names two parties.  Judges in
    the table ``loaded`` are left out."""
    columns = list(JUDGES.columns)
    rows = star.combinations.join(star.keys, "judge_name", "inner")
    if loaded is not None:
        rows = rows.join(loaded, JUDGES.key, "left_anti")
    flagged = flag_violations(rows, key=None, not_null=list(JUDGES.not_null), max_length=list(JUDGES.max_length), limit=limit)
    order = Window.partitionBy("judge_id").orderBy(F.size("violations") > 0, "first_case_id", *columns)
    ranked = checkpointed(flagged.withColumn("place", F.row_number().over(order)))
    good = (F.size("violations") == 0) & (F.col("place") == 1)
    repeated = F.when(F.size("violations") == 0, F.array(F.lit(f"primary_key:{JUDGES.key}"))).otherwise(F.col("violations"))
    rejects = ranked.where(~good).select(
        F.lit(JUDGES.name).alias("table_name"), repeated.alias("violations"), F.to_json(F.struct(*columns)).alias("row_json")
    )
    return ranked.where(good).select(*columns), rejects


def judges_of_casetype(cases: DataFrame, name: str) -> DataFrame:
    """One row: the distinct judges of all cases whose type id goes by ``name``, 0 if none does.

    The ids are looked up first, so that cases stored with another name of the same type count.
    """
    ids = cases.where(F.col("casetype_name") == F.lit(name)).select("casetype_id").distinct()
    return cases.join(ids, "casetype_id", "left_semi").agg(F.count_distinct("judge_name").alias("distinct_judges"))


def judge_years(cases: DataFrame) -> DataFrame:
    """Per judge id: name, first and last decision year, distinct years with a
    case, and cases per such year."""
    own = distinct_cases(cases, ["case_id", "judge_name", "case_year"])
    years = own.groupBy("judge_name").agg(
        F.min("case_year").alias("first_year"),
        F.max("case_year").alias("last_year"),
        F.count_distinct("case_year").alias("years_active"),
        F.count(F.lit(1)).alias("cases"),
        F.min("case_id").alias("first_case_id"),
    )
    numbered = dense_index(checkpointed(years), "first_case_id", "judge_id")
    return numbered.select(
        "judge_id", "judge_name", "first_year", "last_year", "years_active",
        (F.col("cases") / F.col("years_active")).alias("cases_per_active_year"),
    )


@cache
def _accented() -> tuple[str, str]:
    """Characters that hold combining marks, and the same ones without them; the marks themselves come last."""
    pairs, marks = [], []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if category(char)[0] == "M":
            marks.append(char)
            continue
        plain = "".join(part for part in normalize("NFD", char) if category(part)[0] != "M")
        if plain != char and len(plain) == 1:
            pairs.append((char, plain))
    return "".join(char for char, _ in pairs) + "".join(marks), "".join(plain for _, plain in pairs)


def plain_name(name: Column | str) -> Column:
    """``name`` in lower case, without accents, with single spaces between its words only."""
    bare = F.translate(F.lower(name), *_accented())
    return F.trim(F.regexp_replace(bare, r"(?U)\s+", " "))


def misspelled_pairs(names: DataFrame) -> DataFrame:
    """``(a, b)`` for the plain names in ``names(plain)`` that differ in one letter of one longer word.

    One letter added, dropped or replaced: then both names are equal after
    leaving out at most one letter of that word.  So each name is listed
    under every such shortened form, and only names under the same form meet.  These
    are few, however many judges share a first or a last name.
    """

    def shortened(word: Column, place: Column) -> Column:
        others = F.array_join(F.concat(F.slice("words", F.lit(1), place), F.array(F.lit("")), F.slice("words", place + 2, F.size("words"))), " ")
        return F.when(
            F.length(word) >= SPELLED_WORD,
            F.transform(
                F.sequence(F.lit(0), F.length(word)),
                lambda at: F.xxhash64(place, others, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    listed = names.withColumn("words", F.split("plain", " "))
    listed = listed.select("plain", F.explode(F.array_distinct(F.flatten(F.transform("words", shortened)))).alias("form"))
    left, right = listed.withColumnRenamed("plain", "a"), listed.withColumnRenamed("plain", "b")
    one_letter = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right, "form").where(one_letter).select("a", "b").distinct()


def name_variants(cases: DataFrame) -> DataFrame:
    """Per stored judge name, the name that its judge goes by, and how many spellings the judge has.

    Spellings belong together if their plain forms are equal or a letter apart
    (see :func:`misspelled_pairs`), also by way of others.  The judge's name is
    the spelling with the most cases, of equal ones that with the smallest case id.
    """
    own = distinct_cases(cases, ["case_id", "judge_name"]).where(F.col("judge_name").isNotNull())
    names = own.groupBy("judge_name").agg(F.count(F.lit(1)).alias("cases"), F.min("case_id").alias("first_case"))
    names = checkpointed(names.withColumn("plain", plain_name("judge_name")))
    judges = connected_components(misspelled_pairs(names.select("plain").distinct()))
    named = names.join(judges, names.plain == judges.node, "left").select(
        "judge_name", "cases", "first_case", F.coalesce("root", "plain").alias("judge")
    )
    best = F.max_by("judge_name", F.struct("cases", -F.col("first_case")))
    shared = named.groupBy("judge").agg(best.alias("shared_name"), F.count(F.lit(1)).alias("variants"))
    return named.join(shared, "judge").select("judge_name", "shared_name", "variants", "cases")


def load_star(spark: SparkSession, star: StarSchema, database: str, limit: int = LENGTH_LIMIT) -> dict[str, str]:
    """Check the star tables and write them into ``database``.

    Creates ``cases``, ``judges`` and ``casetype`` with their declared column
    types (when absent) plus a ``rejects`` table.  Rows breaking a rule go to
    ``rejects`` with the rules they break and their values as JSON; the rest
    replace each table's contents.  Every table is overwritten as a whole, so
    rerunning after a stop leaves the tables as one complete run does.
    Returns the qualified table names.
    """
    names = {}
    rejects = []
    for rules, df in ((CASES, star.cases), (JUDGES, star.judges), (CASETYPE, star.casetype)):
        name = f"{database}.{rules.name}"
        create_table(spark, name, rules.ddl)
        good, bad = _one_row_per_judge(star, limit) if rules is JUDGES else _checked(rules, df, limit)
        overwrite_table(good, name)
        rejects.append(bad)
        names[rules.name] = name
    rejects_name = f"{database}.rejects"
    create_table(spark, rejects_name, REJECTS_DDL)
    overwrite_table(stack_by_name(rejects), rejects_name)
    names["rejects"] = rejects_name
    return names


def given_judges(spark: SparkSession, database: str) -> DataFrame:
    """``judge_name, judge_id`` of every judge numbered so far, also of those whose rows are in ``rejects``."""
    refused = spark.table(f"{database}.rejects").where(F.col("table_name") == JUDGES.name)
    refused = refused.select(F.from_json("row_json", "judge_name STRING, judge_id BIGINT").alias("row")).select("row.*")
    named = spark.table(f"{database}.{JUDGES.name}").select("judge_name", "judge_id").union(refused)
    return checkpointed(named.where("judge_name IS NOT NULL AND judge_id IS NOT NULL").distinct())


def update_star(spark: SparkSession, export: DataFrame, database: str, limit: int = LENGTH_LIMIT) -> None:
    """Add the cases of a later export that the star tables in ``database`` lack, with their judges and case types.

    Nothing already loaded changes, and judges keep their ids.  Only the missing
    cases are split and checked; rows breaking a rule are added to ``rejects``
    once.  Judges and case types are written before the cases that need
    them, and every step adds missing keys only: so the same export can be loaded
    again, also after a stop, and leaves the tables as one complete run does.
    """
    cases = spark.table(f"{database}.{CASES.name}").select(CASES.key)
    missing = checkpointed(export.join(cases, CASES.key, "left_anti"))
    star = StarSchema(missing, given_judges(spark, database))
    for rules in (JUDGES, CASETYPE, CASES):
        name = f"{database}.{rules.name}"
        loaded = spark.table(name).select(rules.key)
        if rules is JUDGES:
            good, bad = _one_row_per_judge(star, limit, loaded)
        else:
            rows = star.cases if rules is CASES else star.casetype
            good, bad = _checked(rules, rows.join(loaded, rules.key, "left_anti"), limit)
        merge_new_keys(bad, f"{database}.rejects", ["table_name", "row_json"])
        append_table(good, name)


def outcome_rollup(cases: DataFrame) -> DataFrame:
    """Per party and case category: cases with a known outcome, liberal
    decisions, and the whole-number liberal percentage (ties to even).

    Rows without a party are left out; ``num_lib_decisions`` is 0 when no
    outcome is known and ``percent_liberal`` is then null.
    """
    c = distinct_cases(cases, ["case_id", "party_name", "category_name", "libcon_id"]).where(
        F.col("party_name").isNotNull()
    )
    agg = c.groupBy("party_name", "category_name").agg(
        F.count("libcon_id").alias("total_cases"),
        F.coalesce(F.sum("libcon_id"), F.lit(0)).cast("bigint").alias("num_lib_decisions"),
    )
    return agg.select(
        "total_cases", "party_name", "category_name", "num_lib_decisions",
        percent("num_lib_decisions", "total_cases", "half_even").alias("percent_liberal"),
    )


def write_rollup(spark: SparkSession, rollup: DataFrame, database: str) -> str:
    """Write the outcome rollup as table ``rollup`` (keyed on party and category)."""
    name = f"{database}.rollup"
    create_table(spark, name, ROLLUP_DDL)
    overwrite_table(rollup, name)
    return name


def party_conflicts(cases: DataFrame) -> DataFrame:
    """Judge names recorded with two or more distinct parties: one row per
    name and party with that name's cases under the party."""
    c = distinct_cases(cases, ["case_id", "judge_name", "party_name"]).where(F.col("party_name").isNotNull())
    per_party = c.groupBy("judge_name", "party_name").agg(F.count(F.lit(1)).alias("cases"))
    conflicted = per_party.groupBy("judge_name").agg(F.count(F.lit(1)).alias("parties")).where("parties >= 2")
    return per_party.join(conflicted.select("judge_name"), "judge_name", "left_semi")


def liberal_share_per_year(cases: DataFrame) -> DataFrame:
    """Per decision year and party: cases with a known outcome, liberal ones,
    and their unrounded share."""
    c = distinct_cases(cases, ["case_id", "case_year", "party_name", "libcon_id"]).where(
        F.col("party_name").isNotNull() & F.col("libcon_id").isNotNull()
    )
    agg = c.groupBy("case_year", "party_name").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("libcon_id").cast("bigint").alias("liberal")
    )
    return agg.withColumn("liberal_share", ratio("liberal", "cases"))


def outcome_chances(cases: DataFrame, split_year: int = 2016) -> DataFrame:
    """For each case from ``split_year`` on, the estimated chance of a liberal outcome.

    A logistic regression learns from earlier cases with a known outcome: the
    judge and their party, gender and race, the case type and the category.
    What it has not seen, such as a new judge, counts as average.  If all
    earlier outcomes agree, or there are none, the chance is their smoothed share.
    """
    traits = ["judge_name", "party_name", "gender_name", "race_name", "casetype_name", "category_name"]
    distinct = distinct_cases(cases, ["case_id", "case_year", "libcon_id", *traits])
    earlier = distinct.where((F.col("case_year") < split_year) & F.col("libcon_id").isNotNull())
    later = distinct.where(F.col("case_year") >= split_year)
    known, liberal = earlier.agg(F.count(F.lit(1)), F.coalesce(F.sum("libcon_id"), F.lit(0))).first()
    if liberal in (0, known):
        return later.select("case_id", "case_year", "libcon_id", F.lit((liberal + 1) / (known + 2)).alias("liberal_chance"))
    hasher = FeatureHasher(inputCols=traits, outputCol="features", numFeatures=TRAIT_FEATURES)
    regression = LogisticRegression(labelCol="libcon_id", regParam=0.01, maxIter=50)
    model = regression.fit(hasher.transform(earlier).select("features", "libcon_id"))
    chance = vector_to_array("probability")[1]
    return model.transform(hasher.transform(later)).select(
        "case_id", "case_year", "libcon_id", chance.alias("liberal_chance")
    )


def judge_profiles(cases: DataFrame) -> DataFrame:
    """Per generated judge id: name, cases, liberal outcomes, liberal share
    among known outcomes, and the sorted distinct parties recorded.

    All per-judge figures and the smallest case id (which fixes the judge's
    id) come from one aggregate over the cases; only the per-judge rows are
    then numbered.
    """
    c = distinct_cases(cases, ["case_id", "judge_name", "party_name", "libcon_id"])
    per_judge = c.groupBy("judge_name").agg(
        F.min("case_id").alias("first_case"),
        F.count(F.lit(1)).alias("cases"),
        F.coalesce(F.sum("libcon_id"), F.lit(0)).cast("bigint").alias("liberal"),
        F.count("libcon_id").alias("known"),
        F.array_sort(F.collect_set("party_name")).alias("parties"),
    )
    return dense_index(per_judge, "first_case", "judge_id").select(
        "judge_id", "judge_name", "cases", "liberal", ratio("liberal", "known").alias("liberal_share"), "parties"
    )


def judge_casetype_mix(cases: DataFrame) -> DataFrame:
    """Per judge id and case type: cases heard and the liberal share among
    those with a known outcome (null when none is known).

    One aggregate per judge name and case type also keeps each pair's
    smallest case id; that small table (stored once in the checkpoint
    folder) gives both the judge ids and the result, so the export is read
    once.
    """
    c = distinct_cases(cases, ["case_id", "judge_name", "casetype_id", "libcon_id"])
    per_pair = checkpointed(
        c.groupBy("judge_name", "casetype_id").agg(
            F.count(F.lit(1)).alias("cases"),
            F.sum("libcon_id").alias("__liberal"),
            F.count("libcon_id").alias("__known"),
            F.min("case_id").alias("first_case_id"),
        )
    )
    keys = judge_keys_of(per_pair.select("judge_name", "first_case_id"))
    return per_pair.join(keys, "judge_name", "inner").select(
        "judge_id", "casetype_id", "cases", ratio("__liberal", "__known").alias("liberal_share")
    )


def judges_per_casetype_estimate(cases: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per case type: exact distinct cases and estimated distinct judge names.

    Copies are removed first, so the exact case count is a plain count and
    the only sketch kept is one HyperLogLog++ buffer per case type and task
    (``rsd`` 0.02 gives 4096 registers, about 1.6% standard error).  An exact
    distinct count beside the estimate would instead make Spark keep a
    sketch per case type and case id.
    """
    distinct = distinct_cases(cases, ["case_id", "casetype_id", "casetype_name", "judge_name"])
    return distinct.groupBy("casetype_id", "casetype_name").agg(
        F.count(F.lit(1)).alias("cases"),
        F.approx_count_distinct("judge_name", rsd).alias("judges_estimate"),
    )


def read_case_export(spark: SparkSession, path: str, null_token: str = "NA") -> DataFrame:
    """Read the court export as headed CSV with the declared case schema.

    ``null_token`` reads as null; doubled quotes inside quoted fields keep
    commas and quotes in names whole.
    """
    return read_delimited(spark, path, SCHEMAS["case_records"], null_token=null_token)


# ---------------------------------------------------------------- jobs over a folder of raw tables


def _cases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "case_records")


def court_star_load(spark: SparkSession, base: str) -> DataFrame:
    """Build, check and write the star tables into a fresh database; return the cases table."""
    database = new_database(spark, "court")
    names = load_star(spark, star_schema(_cases(spark, base)), database)
    return spark.table(names["cases"])


def judge_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The judges table, before checks: one row per distinct judge combination."""
    return star_schema(_cases(spark, base)).judges


def casetype_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The case-type table: distinct id and name pairs."""
    return star_schema(_cases(spark, base)).casetype


def court_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each declared rule of the three star tables (22 rows)."""
    return star_constraint_report(star_schema(_cases(spark, base)))


def judges_in_casetype(spark: SparkSession, base: str, casetype_name: str = "criminal court motions") -> DataFrame:
    """Distinct judges who heard cases of the named type."""
    return judges_of_casetype(_cases(spark, base), casetype_name)


def judge_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """The spellings of every judge's name, each with the judge's shared name."""
    return name_variants(_cases(spark, base))


def judge_tenure(spark: SparkSession, base: str) -> DataFrame:
    """Years active and cases per active year of every judge."""
    return judge_years(_cases(spark, base))


def court_outcome_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The outcome rollup, written as table ``rollup`` in a fresh database and read back."""
    database = new_database(spark, "court")
    return spark.table(write_rollup(spark, outcome_rollup(_cases(spark, base)), database))


def judge_party_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Judges recorded under more than one party."""
    return party_conflicts(_cases(spark, base))


def liberal_share_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Liberal share per decision year and party."""
    return liberal_share_per_year(_cases(spark, base))


def case_outcome_forecast(spark: SparkSession, base: str, split_year: int = 2016) -> DataFrame:
    """Chance of a liberal outcome for cases from ``split_year`` on, learned from earlier ones."""
    return outcome_chances(_cases(spark, base), split_year)


def judge_outcome_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-judge cases, outcomes and parties."""
    return judge_profiles(_cases(spark, base))


def judge_casetype_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per judge and case type: cases and liberal share."""
    return judge_casetype_mix(_cases(spark, base))


def approx_judges_per_casetype(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct judges per case type."""
    return judges_per_casetype_estimate(_cases(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_JUDGE_KEYS_SQL = """
SELECT judge_name, CAST(row_number() OVER (ORDER BY MIN(case_id)) - 1 AS BIGINT) AS judge_id
FROM case_records WHERE judge_name IS NOT NULL GROUP BY judge_name
"""

_CASES_SQL = f"""
SELECT c.case_id, c.casetype_id, c.case_year, k.judge_id, c.category_id, c.category_name
FROM (SELECT DISTINCT case_id, casetype_id, case_year, judge_name, category_id, category_name FROM case_records) c
LEFT JOIN ({_JUDGE_KEYS_SQL}) k USING (judge_name)
"""

_JUDGES_SQL = f"""
SELECT DISTINCT k.judge_id, r.judge_name, r.party_name, r.gender_name, r.race_name
FROM case_records r JOIN ({_JUDGE_KEYS_SQL}) k USING (judge_name)
"""

CASETYPE_DIMENSION_SQL = "SELECT DISTINCT casetype_id, casetype_name FROM case_records"

JUDGE_DIMENSION_SQL = _JUDGES_SQL

COURT_STAR_LOAD_SQL = f"""
SELECT * FROM ({_CASES_SQL}) c
WHERE case_id IS NOT NULL AND casetype_id IS NOT NULL AND case_year IS NOT NULL AND judge_id IS NOT NULL
  AND category_id IS NOT NULL AND category_name IS NOT NULL AND length(category_name) <= 255
  AND case_id IN (SELECT case_id FROM ({_CASES_SQL}) GROUP BY case_id HAVING COUNT(*) = 1)
"""


def _report_sql(rules: TableRules, source: str) -> list[str]:
    parts = [
        f"SELECT '{rules.name}' AS table_name, 'primary_key' AS rule, '{rules.key}' AS column_name, "
        f"(SELECT COUNT(*) FROM (SELECT {rules.key} FROM ({source}) GROUP BY {rules.key} HAVING COUNT(*) > 1)) "
        f"AS violations"
    ]
    parts += [
        f"SELECT '{rules.name}', 'not_null', '{c}', (SELECT COUNT(*) FROM ({source}) WHERE {c} IS NULL)"
        for c in rules.not_null
    ]
    parts += [
        f"SELECT '{rules.name}', 'max_length', '{c}', (SELECT COUNT(*) FROM ({source}) WHERE length({c}) > 255)"
        for c in rules.max_length
    ]
    return parts


COURT_CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    _report_sql(CASES, _CASES_SQL) + _report_sql(JUDGES, _JUDGES_SQL) + _report_sql(CASETYPE, CASETYPE_DIMENSION_SQL)
)

JUDGES_IN_CASETYPE_SQL = """
SELECT COUNT(DISTINCT judge_name) AS distinct_judges FROM case_records
WHERE casetype_id IN (SELECT casetype_id FROM case_records WHERE casetype_name = 'criminal court motions')
"""

COURT_OUTCOME_ROLLUP_SQL = """
WITH c AS (SELECT DISTINCT case_id, party_name, category_name, libcon_id FROM case_records WHERE party_name IS NOT NULL)
SELECT COUNT(libcon_id) AS total_cases, party_name, category_name,
       CAST(COALESCE(SUM(libcon_id), 0) AS BIGINT) AS num_lib_decisions,
       round_even(CAST(COALESCE(SUM(libcon_id), 0) AS DOUBLE) / NULLIF(COUNT(libcon_id), 0) * 100, 0) AS percent_liberal
FROM c GROUP BY party_name, category_name
"""

JUDGE_PARTY_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT case_id, judge_name, party_name FROM case_records WHERE party_name IS NOT NULL),
p AS (SELECT judge_name, party_name, COUNT(*) AS cases FROM c GROUP BY 1, 2)
SELECT * FROM p WHERE judge_name IN (SELECT judge_name FROM p GROUP BY judge_name HAVING COUNT(*) >= 2)
"""

LIBERAL_SHARE_BY_YEAR_SQL = """
WITH c AS (SELECT DISTINCT case_id, case_year, party_name, libcon_id FROM case_records
           WHERE party_name IS NOT NULL AND libcon_id IS NOT NULL)
SELECT case_year, party_name, COUNT(*) AS cases, CAST(SUM(libcon_id) AS BIGINT) AS liberal,
       CAST(SUM(libcon_id) AS DOUBLE) / COUNT(*) AS liberal_share
FROM c GROUP BY 1, 2
"""

JUDGE_OUTCOME_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT case_id, judge_name, party_name, libcon_id FROM case_records),
a AS (SELECT judge_name, MIN(case_id) AS first_case, COUNT(*) AS cases,
             CAST(COALESCE(SUM(libcon_id), 0) AS BIGINT) AS liberal, COUNT(libcon_id) AS known,
             list_sort(list_distinct(list(party_name))) AS parties
      FROM c GROUP BY judge_name)
SELECT CAST(row_number() OVER (ORDER BY first_case) - 1 AS BIGINT) AS judge_id, judge_name, cases, liberal,
       CAST(liberal AS DOUBLE) / NULLIF(known, 0) AS liberal_share, parties
FROM a
"""

JUDGE_CASETYPE_OUTCOMES_SQL = f"""
WITH c AS (SELECT DISTINCT case_id, judge_name, casetype_id, libcon_id FROM case_records)
SELECT k.judge_id, c.casetype_id, COUNT(*) AS cases,
       CAST(SUM(c.libcon_id) AS DOUBLE) / NULLIF(COUNT(c.libcon_id), 0) AS liberal_share
FROM c JOIN ({_JUDGE_KEYS_SQL}) k USING (judge_name) GROUP BY 1, 2
"""

JUDGE_TENURE_SQL = """
WITH c AS (SELECT DISTINCT case_id, judge_name, case_year FROM case_records)
SELECT ROW_NUMBER() OVER (ORDER BY MIN(case_id)) - 1 AS judge_id, judge_name, MIN(case_year) AS first_year,
       MAX(case_year) AS last_year, COUNT(DISTINCT case_year) AS years_active,
       COUNT(*) / COUNT(DISTINCT case_year) AS cases_per_active_year
FROM c GROUP BY judge_name
"""

JUDGE_NAME_VARIANTS_SQL = r"""
WITH RECURSIVE n AS (
  SELECT judge_name, COUNT(*) AS cases, MIN(case_id) AS first_case,
         trim(regexp_replace(strip_accents(lower(judge_name)), '\s+', ' ', 'g')) AS plain
  FROM (SELECT DISTINCT case_id, judge_name FROM case_records) GROUP BY judge_name),
p AS (SELECT DISTINCT plain, string_split(plain, ' ') AS words FROM n),
l AS (SELECT a.plain AS a, b.plain AS b
      FROM p a JOIN p b ON len(a.words) = len(b.words) AND abs(length(a.plain) - length(b.plain)) <= 1
      WHERE a.plain <> b.plain
        AND len(list_filter(list_zip(a.words, b.words), lambda w: w[1] <> w[2])) = 1
        AND len(list_filter(list_zip(a.words, b.words), lambda w: w[1] <> w[2] AND length(w[1]) >= 5
                            AND length(w[2]) >= 5 AND levenshtein(w[1], w[2]) = 1)) = 1),
r(plain, judge) AS (SELECT plain, plain FROM p UNION SELECT r.plain, l.b FROM r JOIN l ON r.judge = l.a),
j AS (SELECT plain, MIN(judge) AS judge FROM r GROUP BY plain),
x AS (SELECT n.*, j.judge FROM n JOIN j USING (plain))
SELECT judge_name, first_value(judge_name) OVER (PARTITION BY judge ORDER BY cases DESC, first_case) AS shared_name,
       COUNT(*) OVER (PARTITION BY judge) AS variants, cases
FROM x
"""
