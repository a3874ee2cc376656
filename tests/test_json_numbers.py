"""Check that numbers in ticket files keep their original formatting. All files created here are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace

from tests.compare import assert_rows_equal
from ticketlake.sources.entities import TICKETS


def test_rewrites_only_files_with_numbers_spark_would_reformat(spark, monkeypatch):
    def replace_and_mark(text, pattern, replacement, original_replace=regexp_replace):
        return replace(
            original_replace(text, pattern, replacement),
            lit("untouched"),
            lit("rewritten"),
        )

    monkeypatch.setattr(F, "regexp_replace", replace_and_mark)
    canonical = ["41", "0", "-7"]
    noncanonical = ["41.50", "-0", "1e2", "0.0E-1"]
    template = '{"speeding_tickets": [{"remarks": "untouched", "ticket_time": "2021-01-01 10:00:05", "speed":\n %s}]}'
    files_df = spark.createDataFrame(
        [(template % number,) for number in canonical + noncanonical], "text string"
    )
    record = TICKETS.file_format.parse(files_df.text)[0]
    expected = [(number, "untouched") for number in canonical] + [
        (number, "rewritten") for number in noncanonical
    ]
    assert_rows_equal(
        files_df.select(
            record["speed"].alias("speed"), record["remarks"].alias("remarks")
        ),
        expected,
    )
