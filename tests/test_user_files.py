"""Jobs on a user's own files: CSV with other headers, text folders, and lines that the jobs cannot read."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from sparkmill.operators import payroll
from sparkmill.plans import rejected, text_files, tumor
from sparkmill.sources.delimited import read_csv
from sparkmill.sources.lines import read_table
from tests.helpers import line_table


def _text(spark, lines, path):
    line_table(spark, lines).select("value").write.text(path)


def test_csv_headers_are_mapped_and_missing_ones_reported(spark, scratch_dir):
    path = f"{scratch_dir}/csv"
    spark.createDataFrame([(1, 2.5)], "`Body mass index` int, `Time. in hours` double").write.csv(path, header=True)
    rows = read_csv(spark, path, columns={"hours": "Time. in hours", "bmi": "Body mass index"})
    assert rows.columns == ["hours", "bmi"] and rows.collect() == [(2.5, 1)]
    with pytest.raises(ValueError, match="Height"):
        read_csv(spark, path, columns={"height": "Height"})


def test_text_jobs_write_lines_and_treat_old_output_as_promised(spark, scratch_dir):
    # Made-up calls and temperatures.
    _text(spark, ["1|2|2026-03-01 00:00:00|2026-03-01 01:05:00|1"], f"{scratch_dir}/calls")
    _text(spark, ["1991 -3", "1990 21", "1990 30"], f"{scratch_dir}/temperatures")
    for _ in range(2):
        text_files.write_text_job(spark, "yearly_max_temperature", f"{scratch_dir}/temperatures", f"{scratch_dir}/top")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/top").collect()] == ["1990\t30", "1991\t0"]
    text_files.write_text_job(spark, "heavy_std_callers", f"{scratch_dir}/calls", f"{scratch_dir}/heavy")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/heavy").collect()] == ["1\t65"]
    with pytest.raises(Exception, match="(?i)already exists"):
        text_files.write_text_job(spark, "heavy_std_callers", f"{scratch_dir}/calls", f"{scratch_dir}/heavy")


def test_track_jobs_together_share_a_reading_and_write_what_each_writes_alone(spark, scratch_dir):
    # Made-up plays: repeats, a line cut short, an empty one, trailing separators and a track without radio plays.
    _text(spark, ["1|20|0|1|1", "1|20|0|1|1", "2|20|1|0|0||", "2|3|1|0|1", "1|3|1", "", "|||", "-4|-100|2|1|0"], f"{scratch_dir}/plays")
    _text(spark, [], f"{scratch_dir}/none")
    seen, track_stats = [], text_files.plays.track_stats
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_files.plays, "track_stats", lambda records, metrics: seen.append(metrics) or track_stats(records, metrics))
        for source in ("plays", "none"):
            text_files.write_text_jobs(spark, f"{scratch_dir}/{source}", {
                job: f"{scratch_dir}/{source}-{job}" for job in ("word_count", *text_files.TRACK_METRICS)})
    assert seen == [["listeners"], ["shares", "radio_plays", "completed_plays", "radio_skips"]] * 2
    for source in ("plays", "none"):
        for job in ("word_count", *text_files.TRACK_METRICS):
            text_files.write_text_job(spark, job, f"{scratch_dir}/{source}", f"{scratch_dir}/alone-{source}-{job}")
            together, alone = ("".join(part.read_text() for part in sorted(Path(f"{scratch_dir}/{at}-{job}").glob("part-*")))
                               for at in (source, f"alone-{source}"))
            assert together == alone and bool(alone) == (source == "plays")


# Deliberately damaged lines, made up for this test, after one good line each.
DAMAGED = {
    "play_lines": ["1|2|0|1|0|", "1|2|0|1", "1|2|x|1|0", "1|99999999999999999999|0|1|0", "|||", ""],
    "call_lines": ["1|2|2026-03-01 00:00:00|2026-03-01 00:10:00|", "1|2|2026-03-01|2026-03-01", "1|2|2026-02-30|2026-03-01|1"],
    "weather_lines": [f"{'00001 20240101':<38}{'41.0':>7} {'9.9':>7}", "00001 2024", f"{'00001 20240101':<38}{'NaN':>7} {'9.9':>7}"],
    "patent_lines": ["a,b,,c,d,", "a,b,c"],
    "payroll_lines": ["Li,Bo,Cook,Inn,F,Salary,,100", "Li,Bo,Cook,Inn,F,Hourly,NaN,,5", "Li,Bo,Cook,Inn,F,Hourly,12.5f,,5",
                      "Li,Bo,Cook,Inn,F,Salary,,", "Li"],
    "patient_lines": ["7|a||||||flu|60", "7|a|13/13/1990|||||flu|60", "7|a||||||flu", "x|a||||||flu|60"],
}


@pytest.mark.parametrize("source", DAMAGED)
def test_damaged_lines_are_listed_and_good_ones_are_not(spark, source):
    found = rejected.rejected_lines(line_table(spark, DAMAGED[source]), source).orderBy("line_no").collect()
    assert [r.value for r in found] == DAMAGED[source][1:]


def test_jobs_run_on_what_the_report_leaves(spark):
    lines = line_table(spark, DAMAGED["payroll_lines"])
    good = lines.join(rejected.rejected_lines(lines, "payroll_lines"), ["file", "line_no"], "left_anti")
    assert payroll.employee_pay(good).count() == payroll.payroll_records(good).count() == 1


def test_best_model_is_chosen_and_stored(spark, small_dir, scratch_dir):
    rows = tumor.feature_vectors(read_table(spark, small_dir, tumor.TABLE))
    compared = tumor.compare_models(rows, folds=2).cache()
    total = {}
    for r in compared.collect():
        total[r.model] = total.get(r.model, 0) + r.correct
    best = min(total, key=lambda m: (-total[m], m))
    assert {r.model for r in compared.where("chosen").collect()} == {best}
    assert compared.where("model = 'naive_bayes'").groupBy().sum("test_rows").first()[0] == rows.count()
    tumor.store_best_model(rows, compared, f"{scratch_dir}/model")
    assert PipelineModel.load(f"{scratch_dir}/model").transform(rows).where("prediction = label").count() > rows.count() / 2
