"""Golden tests of the shared rules on small hand-made records, odd rows included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from caselens.functions.json_lines import is_json_object
from caselens.operators import durations, profile
from caselens.plans import reports
from caselens.sources import extract

# Made-up planning records for the tests: names, agents and texts are invented.
CLEAN = [
    {"CASEOFFICER": "Officer A", "AGENT": "Acme Design", "CASETEXT": "Erect a Garage, erect a WALL.",
     "PUBLICCONSULTATIONSTARTDATE": "01/03/2015", "PUBLICCONSULTATIONENDDATE": "22/03/2015"},
    {"CASEOFFICER": "Officer B", "AGENT": "Acme Design", "CASETEXT": "two-storey (rear) owner's 8kms wall!",
     "PUBLICCONSULTATIONSTARTDATE": "20/02/2016", "PUBLICCONSULTATIONENDDATE": "12/03/2016"},
    {"CASEOFFICER": "Officer A", "AGENT": "Birch Plans", "CASETEXT": "roof:tiles;roof?",
     "PUBLICCONSULTATIONSTARTDATE": "25/12/2015", "PUBLICCONSULTATIONENDDATE": "08/01/2016"},
    {"CASEOFFICER": "", "AGENT": "", "CASETEXT": "",
     "PUBLICCONSULTATIONSTARTDATE": "", "PUBLICCONSULTATIONENDDATE": "10/04/2015"},
    {"CASEOFFICER": "officer a", "AGENT": "Acme Design", "CASETEXT": "new\tdoor garage",
     "PUBLICCONSULTATIONSTARTDATE": "10/06/2015", "PUBLICCONSULTATIONENDDATE": "10/06/2015"},
    {"CASEOFFICER": " ", "AGENT": "Cedar Ltd", "CASETEXT": "café  barn",
     "PUBLICCONSULTATIONSTARTDATE": "10/07/2015", "PUBLICCONSULTATIONENDDATE": "07/07/2015"},
    {"CASEOFFICER": "Officer B", "AGENT": "Birch Plans", "CASETEXT": "porch\n",
     "PUBLICCONSULTATIONSTARTDATE": "05/03/2015", "PUBLICCONSULTATIONENDDATE": None},
    {"CASEOFFICER": "Officer B", "AGENT": "Cedar Ltd", "CASETEXT": "Garage",
     "PUBLICCONSULTATIONSTARTDATE": "5/3/2015", "PUBLICCONSULTATIONENDDATE": "9/3/2015"},
]
FIELDS = ["CASEOFFICER", "AGENT", "CASETEXT", "PUBLICCONSULTATIONSTARTDATE", "PUBLICCONSULTATIONENDDATE"]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [tuple(r[f] for f in FIELDS) for r in CLEAN]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up records with nulls and impossible dates.
    rows = [
        (None, None, None, "05/03", "10/03/2015"),
        ("Officer C", "Dale Ltd", "shed", "01/04/2015", "31/04/2015"),
        (None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


def test_record_count_counts_every_row(clean, dirty):
    assert profile.record_count(clean).first()["n"] == 8
    assert profile.record_count(dirty).first()["n"] == 3


def test_officers_are_exact_strings_in_code_point_order(clean):
    got = [r[0] for r in profile.distinct_values(clean, "CASEOFFICER").collect()]
    assert got == [" ", "Officer A", "Officer B", "officer a"]


@pytest.mark.parametrize("n,expected", [(2, [("Acme Design", 3), ("Birch Plans", 2)]), (0, []), (-1, []),
                                        (99, [("Acme Design", 3), ("Birch Plans", 2), ("Cedar Ltd", 2)])])
def test_top_agents_break_ties_by_name_and_clamp_n(clean, n, expected):
    assert [tuple(r) for r in profile.top_values(clean, "AGENT", n).collect()] == expected


def test_top_n_is_prefix_of_top_n_plus_one(clean):
    for n in range(4):
        small = profile.top_values(clean, "AGENT", n).collect()
        assert small == profile.top_values(clean, "AGENT", n + 1).collect()[:n]


def test_durations_and_means(clean):
    days = sorted(r["days"] for r in durations.duration_days(clean).collect())
    assert days == sorted([21, 21, 14, 0, -3, 4])
    mean = durations.mean_duration(clean).first()
    assert (mean["total_days"], mean["n"], mean["mean_days_int"]) == (57, 6, 9)
    assert mean["mean_days"] == pytest.approx(9.5)
    assert reports.mean_report(clean).first()["line"] == "9 [9.500000]"


def test_swapping_dates_negates_means(clean):
    swapped = clean.select(
        "CASEOFFICER", "AGENT", "CASETEXT",
        F.col("PUBLICCONSULTATIONENDDATE").alias("PUBLICCONSULTATIONSTARTDATE"),
        F.col("PUBLICCONSULTATIONSTARTDATE").alias("PUBLICCONSULTATIONENDDATE"),
    )
    assert reports.mean_report(swapped).first()["line"] == "-9 [-9.500000]"
    assert durations.mean_duration(swapped).first()["mean_days_int"] == -9


def test_histogram_weights_equal_the_mean(clean):
    hist = durations.duration_histogram(clean).collect()
    mean = durations.mean_duration(clean).first()
    assert sum(r["days"] * r["n"] for r in hist) == mean["total_days"]
    assert sum(r["n"] for r in hist) == mean["n"]


def test_no_durations_gives_n_zero_and_nulls(dirty):
    mean = durations.mean_duration(dirty).first()
    assert (mean["total_days"], mean["n"], mean["mean_days_int"], mean["mean_days"]) == (None, 0, None, None)
    assert reports.mean_report(dirty).first()["line"] == "null [null]"


def test_strict_mean_raises_on_malformed_dates(dirty):
    with pytest.raises(Exception, match="malformed consultation date text"):
        durations.strict_mean_duration(dirty).collect()


def test_strict_mean_checks_rows_with_one_date(spark):
    # Made-up rows: the bad start text sits on a row whose end is missing.
    df = spark.createDataFrame([("01/01/2015", "05/01/2015"), ("31/04/2015", None)],
                               "PUBLICCONSULTATIONSTARTDATE string, PUBLICCONSULTATIONENDDATE string")
    with pytest.raises(Exception, match="31/04/2015"):
        durations.strict_mean_duration(df).collect()


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([("10/01/2015", "03/01/2015"), ("10/01/2015", "10/01/2015")],
                               "PUBLICCONSULTATIONSTARTDATE string, PUBLICCONSULTATIONENDDATE string")
    mean = durations.mean_duration(df).first()
    assert (mean["total_days"], mean["mean_days_int"]) == (-7, -3)


def test_half_rounds_away_from_zero_in_report(spark):
    # total 1 over 128 records: 0.0078125 prints as 0.007813.
    rows = [("01/01/2015", "02/01/2015")] + [("01/01/2015", "01/01/2015")] * 127
    df = spark.createDataFrame(rows, "PUBLICCONSULTATIONSTARTDATE string, PUBLICCONSULTATIONENDDATE string")
    assert reports.mean_report(df).first()["line"] == "0 [0.007813]"


def test_missing_or_non_text_column_fails_up_front(spark):
    df = spark.createDataFrame([(1,)], "AGENT bigint")
    with pytest.raises(TypeError, match="AGENT"):
        profile.top_values(df, "AGENT", 3)
    with pytest.raises(ValueError, match="CASEOFFICER"):
        profile.distinct_values(df, "CASEOFFICER")


def test_fill_profile_sums_to_row_count(clean, dirty):
    df = clean.unionByName(dirty)
    for r in profile.field_fill_profile(df, FIELDS).collect():
        assert r["n_null"] + r["n_empty"] + r["n_blank"] + r["n_value"] == 11
    officer = profile.field_fill_profile(df, ["CASEOFFICER"]).first()
    assert (officer["n_null"], officer["n_empty"], officer["n_blank"], officer["n_value"]) == (2, 1, 1, 7)


# ------------------------------------------------------------- JSON lines

JSON_CASES = [
    '{"a":1}', ' {"a":1} ', "{}", "{ }", '{"a":{"b":[1,{"c":"}"}]}}', '{"a":"x\\"}y"}', '{"a":"[{"}',
    '{"a":1} x', '{"a":1}{"b":2}', '{"a":1} {}', '{"a":1}}', '{"a":1}]', '{"a":1', '{"RECORDID": ', "]", "[",
    "NULL", "not json at all", "[1]", '[{"a":1}]', "1", '"text"', "null", '{"a":NaN}', '{"a":01}',
    '{"a":"tab\there"}', '{"a":1,}', "{'a':1}", '{"a":1} "x"', '{"a":"\\u00e9"}', '{"a":[]}', '{"a":1}\t',
]


@pytest.mark.parametrize("text", JSON_CASES)
def test_json_object_check_matches_python(spark, text):
    def reject(constant):
        raise ValueError(f"{constant} is not standard JSON")

    try:
        expected = isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        expected = False
    got = spark.createDataFrame([(text,)], "t string").select(is_json_object("t").alias("ok")).first()["ok"]
    assert got == expected


# Made-up lines that are nearly JSON objects, and objects with repeated keys.
NEAR_CASES = [
    '{"RECORDID":7,"AGENT":"x",garbage}', '{"RECORDID":5,,"AGENT":"y"}', '{"AGENT":"x",}', "{foo}", "{'AGENT':'s'}",
    '{"AGENT" "x"}', '{"AGENT":"x","AGENT":tru}', '{"AGENT":"x","AGENT":"y"', '{"AGENT":"x","AGENT":"y"} z',
    '{"LOCATION":{"E":1,"E":2}}', '{"AGENT":"x","AGENT":"y"}', '{"AGENT":"x","AG\\u0045NT":"z"}',
    '{"L":[{"a":1,"a":{"b":2,"b":3}}, 4],"AGENT":"{\\"AGENT\\":1","RECORDID":1,"RECORDID":2}',
]


def test_scan_fields_and_record_id(spark):
    # Made-up extract lines.
    lines = [
        '{"RECORDID": 7, "AGENT": 123, "CASEOFFICER": "Caf\\u00e9", "CASETEXT": null}',
        '{"RECORDID": "8", "AGENT": "A"}',
        '{"RECORDID": 12345678901234567890123}',
        '{"RECORDID": 1.5, "LOCATION": {"EASTING": 1}}',
        '{"RECORDID": 9',
        "",
        "   ",
    ]
    df = spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line_text string")
    got = {r["line_no"]: r for r in extract.scan_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1]["RECORDID"], got[1]["AGENT"], got[1]["CASEOFFICER"], got[1]["CASETEXT"]) == (7, "123", "Café", None)
    assert (got[2]["RECORDID"], got[2]["AGENT"]) == (None, "A")
    assert got[3]["RECORDID"] is None and got[4]["RECORDID"] is None
    assert got[5]["is_corrupt"] and got[5]["RECORDID"] is None
    assert not any(got[i]["is_corrupt"] for i in (1, 2, 3, 4))


def test_one_pass_words_equal_split_and_filter(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from caselens.functions.text import is_word, raw_tokens, words_of

    alphabet = st.sampled_from(list("abcXYZ ,.:;?\t\n-'0é") + ["İ", "K"])
    texts = st.lists(st.text(alphabet, max_size=40) | st.none(), min_size=1, max_size=30)

    @settings(max_examples=15, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        one_pass = df.select(F.coalesce(words_of("t"), F.array()).alias("w")).collect()
        split = df.select(F.coalesce(F.filter(raw_tokens("t"), lambda w: is_word(w)), F.array()).alias("w")).collect()
        assert [r["w"] for r in one_pass] == [r["w"] for r in split]

    check()


def test_date_rule_matches_python_calendar(spark):
    import re
    from datetime import date

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from caselens.functions.dates import dmy_date

    part = st.text(st.sampled_from("0123456789"), min_size=1, max_size=3)
    year = st.text(st.sampled_from("0123456789"), min_size=3, max_size=5)
    shaped = st.builds(lambda d, m, y: f"{d}/{m}/{y}", part, part, year)
    noise = st.text(st.sampled_from("0123456789/ -:x"), max_size=12)
    texts = st.lists(shaped | noise | st.sampled_from(["29/02/2016", "29/02/1900", "29/02/2000", "31/12/9999",
                                                       "01/01/0000", "01/01/0001", "1/1/1582"]), min_size=1, max_size=40)

    def expected(t):
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if not m:
            return None
        try:
            return date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        except ValueError:
            return None

    @settings(max_examples=10, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r["d"] for r in df.select(dmy_date("t").alias("d")).collect()]
        assert got == [expected(v) for v in values]

    check()


def test_json_values_are_kept_as_written(spark):
    # Lines made up for the test.
    from caselens.sources import extract

    lines = {
        '{"AGENT": 1.50, "RECORDID": 5}': "1.50",
        '{"AGENT": 1e3}': "1e3",
        '{"AGENT": {"b":1,  "a":[2, 3.0]} }': '{"b":1,  "a":[2, 3.0]}',
        '{"AGENT": 1234567890123456789012345678901234567890}': "1234567890123456789012345678901234567890",
        '{"AGENT": "a", "AGENT": "b"}': "b",
        '{"AGENT": "1.50 \\" x"}': '1.50 " x',
        '{"CASETEXT": "\\"AGENT\\": 5", "AGENT": true}': "true",
        '{"AGENT": null}': None,
    }
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line_text string")
    rows = extract.scan_lines(df).orderBy("line_no").collect()
    assert [r.AGENT for r in rows] == list(lines.values())
    assert not any(r.is_corrupt for r in rows)
