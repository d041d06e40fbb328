import csv
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, explode, lit

from cadencia.functions import buckets, csv_fields, dates, missing, numbers, text


def apply_to_values(spark, function, values, dtype):
    """Apply a column function to each value and return the results in input order."""
    literals = array(*[lit(value).cast(dtype) for value in values])
    df = spark.range(1).select(explode(literals).alias("x"))
    return [row[0] for row in df.select(function("x")).collect()]


def check(spark, function, dtype, cases):
    inputs, expected = zip(*cases)
    assert apply_to_values(spark, function, inputs, dtype) == list(expected)


def test_completion_buckets_include_only_lower_bound(spark):
    cases = [
        (-0.01, None),
        (0, "0 - 25%"),
        (0.25, "25 - 50%"),
        (0.7499, "50 - 75%"),
        (0.75, "75 - 100%"),
        (1, None),
        (math.nan, None),
        (None, None),
    ]
    check(spark, buckets.completion_bucket, "double", cases)


def test_close_last_includes_upper_bound_of_last_bucket(spark):
    cases = [(1, "75 - 100%"), (1.01, None), (math.nan, None)]
    check(
        spark, lambda x: buckets.completion_bucket(x, close_last=True), "double", cases
    )


def test_bucketize_requires_one_more_edge_than_labels(spark):
    with pytest.raises(ValueError, match="one more edge"):
        buckets.bucketize("x", [0, 1], ["a", "b"])


def test_engagement_buckets_are_contiguous(spark):
    abandoned, low, medium, complete = buckets.ENGAGEMENT_LABELS
    cases = [
        (-0.1, None),
        (0, abandoned),
        (0.001, low),
        (0.5, low),
        (0.505, medium),
        (0.999, medium),
        (1, complete),
        (1.5, complete),
        (math.nan, None),
    ]
    check(spark, buckets.engagement_bucket, "double", cases)


def test_age_bands(spark):
    cases = [
        (17, None),
        (18, "18-24 Años"),
        (34, "25-34 Años"),
        (35, "35-49 Años"),
        (50, "50+ Años"),
    ]
    check(spark, buckets.age_band, "int", cases)


def test_dominant_level_returns_all_tied_levels(spark):
    def get_dominant_level(counts):
        levels = enumerate(buckets.INTENSITIES)
        return buckets.dominant_level(
            {level: col(counts)[index] for index, level in levels}
        )

    cases = [([1, 4, 4], "Medium/High"), ([2, 1, 0], "Low"), ([0, 0, 0], None)]
    check(spark, get_dominant_level, "array<int>", cases)


def test_round_half_even_scales_before_breaking_ties(spark):
    cases = [(6.25, 6.2), (6.75, 6.8), (17 / 2000 * 100, 0.8)]
    check(spark, numbers.round_half_even, "double", cases)


def test_format_label_matches_python_formatting(spark):
    values = [0.05, 0.25, 0.35, 6.25, 1234567.891, 99.95]
    labels = apply_to_values(
        spark, lambda x: numbers.format_label(x, 1, "%"), values, "double"
    )
    assert labels == [f"{value:,.1f}%" for value in values]


def test_format_label_truncates_toward_zero(spark):
    cases = [(2524.99, "2,524"), (-0.5, "0"), (-1999.9, "-1,999"), (math.inf, None)]
    check(spark, lambda x: numbers.format_label(x, truncate=True), "double", cases)


def test_is_finite_rejects_nan_and_infinity(spark):
    cases = [
        (0, True),
        (math.inf, False),
        (-math.inf, False),
        (math.nan, False),
        (None, None),
    ]
    check(spark, missing.is_finite, "double", cases)


def test_parse_event_date_requires_valid_complete_date(spark):
    leap_day = date(2024, 2, 29)
    cases = [
        ("2024-02-29", leap_day),
        ("2024-02-29T23:59", leap_day),
        ("2024-02-29 noon", leap_day),
        ("2025-02-29", None),
        ("2024-2-29", None),
        (" 2024-02-29", None),
        ("2024", None),
    ]
    check(spark, dates.parse_event_date, "string", cases)


def test_parse_event_date_accepts_custom_format(spark):
    cases = [("29/02/2024", date(2024, 2, 29)), ("soon", None)]
    check(spark, lambda x: dates.parse_event_date(x, "dd/MM/yyyy"), "string", cases)


def test_weeks_start_on_monday(spark):
    sunday = date(2025, 1, 5)
    monday = date(2025, 1, 6)
    check(
        spark,
        dates.week_start,
        "date",
        [(sunday, date(2024, 12, 30)), (monday, monday)],
    )
    check(
        spark,
        dates.day_name,
        "date",
        [(sunday, "Sunday"), (monday, "Monday"), (None, None)],
    )


def test_contains_pattern_ignores_case_but_not_accents(spark):
    cases = [("EL PERÚ", True), ("Peru", False), ("Perú", False), (None, None)]
    check(spark, lambda x: text.contains_pattern(x, "perú"), "string", cases)


def test_split_distinct_trims_and_deduplicates(spark):
    cases = [
        (" Pop | Salsa||Pop|pop", ["Pop", "Salsa", "pop"]),
        (" ", []),
        (None, None),
    ]
    check(spark, lambda x: text.split_distinct(x, "|"), "string", cases)


def test_extract_json_string_requires_valid_json_and_string_value(spark):
    # Synthetic event properties, most of them deliberately malformed.
    cases = [
        ('{"app": {"version": "1.0"}}', "1.0"),
        (' {"app": {"version": ""}}\n', ""),
        ('{"app": {"version": "1.0"}', None),
        ('{"app": {"version": "1.0"}}]', None),
        ('{"app": {"version": "1.0"}}, {}', None),
        ('{"app": {"version": 1.0}}', None),
        ('[{"app": {"version": "1.0"}}]', None),
        ('{"app": {"version": "1.0"}, "x": {"k": 1, "k": 2}}', "1.0"),
        ('{"app": {"version": "1.0", "version": "2.0"}}', "2.0"),
        ('{"app": {"version": "1.0"}},"end of text"', None),
        ('{"app": {"version": "1.0"}}, null', None),
        ('{}], "parts": [{}, {"app": {"version": "1.0"}}', None),
        ('{"app": {"version": "1.0", "x": tru}}', None),
        ('{"app": {"version": "1.0"}, "x": NaN}', None),
        ('{"app": {"version": "1.0"}, "x": "\\q"}', None),
        ('{"app": "{\\"version\\": \\"1.0\\"}"}', None),
        ("", None),
        (None, None),
    ]
    check(spark, lambda x: text.extract_json_string(x, "app.version"), "string", cases)

    def extract_from_parsed_paths(x):
        parsed = text.parse_json_paths(x, ["app.build", "x.k.y", "app.version"])
        return text.extract_json_string(x, "app.version", parsed)

    check(spark, extract_from_parsed_paths, "string", cases)


def test_split_record_parses_csv_writer_output(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(200):
        fields = [
            "".join(rng.choices('a,"\\ é🎵', k=rng.randrange(5))) for _ in range(4)
        ]
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(fields)
        cases.append((line.getvalue(), fields))
    check(spark, csv_fields.split_record, "string", cases)


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Deliberately corrupted records.
    cases = [
        ('a,"b', None),
        ('a,b"c', None),
        ('"a"b,c', None),
        (' "a",b', None),
        ('"""', None),
    ]
    check(spark, csv_fields.split_record, "string", cases)


def test_split_record_handles_very_long_records(spark):
    line = '"' + 'x""' * 100_000 + '"' + ",y" * 20_000
    (fields,) = apply_to_values(spark, csv_fields.split_record, [line], "string")
    assert fields == ['x"' * 100_000, *["y"] * 20_000]


def test_parse_field_accepts_integers_with_zero_fractional_part(spark):
    cases = [
        ("8", 8),
        ("8.0", 8),
        ("+1e1", 10),
        ("8.5", None),
        (" 8", None),
        ("3000000000", None),
    ]
    check(spark, lambda x: csv_fields.parse_field(x, "int"), "string", cases)
    precision_cases = [("9007199254740993", 9007199254740993)]
    check(
        spark, lambda x: csv_fields.parse_field(x, "bigint"), "string", precision_cases
    )
