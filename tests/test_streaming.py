"""Incremental jobs: files arrive in several deliveries, the job stops and restarts between them, and the
running table must equal the batch job over everything delivered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import calls, patents, patients, plays, weather, words
from sparkmill.streaming import jobs, merge
from tests.helpers import line_table


def _deliver(spark, lines, landing, k):
    lines.write.parquet(f"{landing}/delivery={k:04d}")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_word_count_across_restarts(spark, scratch_dir):
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    first = line_table(spark, ["to be or", "not to be"], "a.txt")
    second = line_table(spark, ["be quick", "", "To be"], "b.txt")
    _deliver(spark, first, landing, 0)
    jobs.run_word_count(spark, landing, work)
    jobs.run_word_count(spark, landing, work)  # a restart with nothing new changes nothing
    _deliver(spark, second, landing, 1)
    got = jobs.run_word_count(spark, landing, work)
    _same(got, words.word_count(first.unionByName(second)))


def test_replayed_batch_after_a_crash_counts_once(spark, scratch_dir):
    import glob
    import os
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    first = line_table(spark, ["to be or", "not to be"], "a.txt")
    second = line_table(spark, ["be quick", "To be"], "b.txt")
    _deliver(spark, first, landing, 0)
    jobs.run_word_count(spark, landing, work, compact_every=100)
    _deliver(spark, second, landing, 1)
    jobs.run_word_count(spark, landing, work, compact_every=100)
    # Stand-in for a crash after the batch wrote its output but before Spark recorded the batch as done:
    # remove the last commit marker this test's own run wrote, so the restart replays that batch.
    commits = sorted(glob.glob(f"{work}/checkpoint/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    last = commits[-1]
    for marker in [last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")]:
        if os.path.exists(marker):
            os.remove(marker)
    got = jobs.run_word_count(spark, landing, work, compact_every=100)
    _same(got, words.word_count(first.unionByName(second)))
    # the batch was run again under its own id, not counted as new data
    from sparkmill.streaming.running import batch_ids
    assert os.path.exists(last) and batch_ids(spark, f"{work}/table") == [0, 1]


def test_snapshots_bound_reads_and_keep_totals(spark, scratch_dir):
    from sparkmill.streaming.running import latest_snapshot
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    deliveries = [["to be or", "not to be"], ["be quick", "", "To be"], ["or not"], ["quick quick", "to"]]
    delivered = []
    for k, text in enumerate(deliveries):
        lines = line_table(spark, text, f"d{k}.txt")
        delivered.append(lines)
        _deliver(spark, lines, landing, k)
        got = jobs.run_word_count(spark, landing, work, compact_every=2)
        everything = delivered[0]
        for more in delivered[1:]:
            everything = everything.unionByName(more)
        _same(got, words.word_count(everything))
    # four runs, a snapshot every second batch: the read takes the snapshot of the last batch and nothing older
    assert latest_snapshot(spark, f"{work}/table") == 3
    assert all("/upto=3/" in f for f in jobs.word_count_table(spark, work).inputFiles())
    _deliver(spark, line_table(spark, ["be"], "last.txt"), landing, 9)
    files = jobs.run_word_count(spark, landing, work, compact_every=2).inputFiles()
    assert all("/upto=3/" in f or "/after=3/batch_id=4/" in f for f in files) and any("/after=3/" in f for f in files)


@pytest.mark.parametrize("run", [jobs.run_word_count, jobs.run_patent_counts, jobs.run_track_stats,
                                 jobs.run_std_minutes, jobs.run_hot_cold_days, jobs.run_patient_redaction])
def test_job_started_before_the_first_file_gives_an_empty_table(spark, scratch_dir, run):
    assert run(spark, f"{scratch_dir}/landing", f"{scratch_dir}/job").count() == 0


def test_backlog_is_taken_in_bounded_batches(spark, scratch_dir):
    from sparkmill.streaming.running import batch_ids
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    texts = [["to be or"], ["not to be"], ["be quick"], ["To be", ""]]
    tables = [line_table(spark, t, f"d{k}.txt") for k, t in enumerate(texts)]
    for k, t in enumerate(tables):
        _deliver(spark, t.coalesce(1), landing, k)
    got = jobs.run_word_count(spark, landing, work, files_per_batch=1)
    everything = tables[0]
    for t in tables[1:]:
        everything = everything.unionByName(t)
    _same(got, words.word_count(everything))
    # one file per delivery, one file per micro-batch
    assert len(batch_ids(spark, f"{work}/table")) == len(tables)


def test_track_stats_and_invalid_count_across_deliveries(spark, scratch_dir, mid_dir):
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    lines = spark.read.parquet(f"{mid_dir}/play_lines.parquet")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    for k, part in enumerate([files[:10], files[10:11], files[11:]]):
        _deliver(spark, lines.where(F.col("file").isin(part)), landing, k)
        jobs.run_track_stats(spark, landing, work)
    _same(jobs.track_stats_table(spark, work), plays.track_stats(plays.play_records(lines)))
    _same(jobs.invalid_line_count_table(spark, work), plays.invalid_record_count(lines))


def test_other_running_tables(spark, scratch_dir):
    # Made-up lines covering late and out-of-order records.
    call_lines = ["1|2|2026-03-01 00:00:00|2026-03-01 00:45:10|1", "1|2|2026-02-27 10:00:00|2026-02-27 10:20:00|1",
                  "3|4|2026-03-01 00:00:00|2026-03-01 02:00:00|0", "1|2|bad|2026-03-01 00:00:00|1"]
    head = "00001 20240101"
    weather_lines = [f"{head:<38}{'41.0':>7} {'9.9':>7}", f"{head:<38}{'43.0':>7} {'12.0':>7}"]
    patent_lines = ["p1,a,p2,b", "p1,c"]
    patient_lines = ["7|alice|1/2/1990|5550100|a@example.com|000000000|F|flu|60"]
    for name, rows, run, batch in [
        ("calls", call_lines, jobs.run_std_minutes,
         lambda df: calls.heavy_std_callers(calls.call_records(df), 60)),
        ("weather", weather_lines, jobs.run_hot_cold_days,
         lambda df: weather.hot_cold_days(weather.weather_records(df), dedupe=True)),
        ("patents", patent_lines, jobs.run_patent_counts,
         lambda df: patents.citation_counts(patents.patent_pairs(df))),
        ("patients", patient_lines, jobs.run_patient_redaction, patients.redact_patient_records),
    ]:
        landing, work = f"{scratch_dir}/{name}/landing", f"{scratch_dir}/{name}/job"
        whole = None
        for k, row in enumerate(rows):
            part = line_table(spark, [row], f"{name}-{k}.txt")
            whole = part if whole is None else whole.unionByName(part)
            _deliver(spark, part, landing, k)
            got = run(spark, landing, work)
        _same(got, batch(whole))


def test_merges_are_idempotent(spark, scratch_dir, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/play_lines.parquet")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    store = merge.track_stats_store(f"{scratch_dir}/tracks")
    first = lines.where(F.col("file").isin(files[:15]))
    assert merge.merge_play_batch(spark, store, first)
    assert not merge.merge_play_batch(spark, store, first)
    assert merge.merge_play_batch(spark, store, lines)  # overlapping batch: only new files count
    _same(store.table(spark), plays.track_stats(plays.play_records(lines)))

    call_lines = spark.read.parquet(f"{mid_dir}/call_lines.parquet")
    cstore = merge.caller_minutes_store(f"{scratch_dir}/calls")
    for batch in (call_lines.where("file < 'cdr-2026-03-10'"), call_lines.where("file >= 'cdr-2026-03-10'"),
                  call_lines):
        merge.merge_call_batch(spark, cstore, batch)
    _same(cstore.table(spark), calls.std_minutes_per_caller(calls.call_records(call_lines)))


def test_known_file_with_other_lines_fails_the_merge(spark, scratch_dir):
    store = merge.caller_minutes_store(f"{scratch_dir}/calls")
    line = "1|2|2026-03-01 00:00:00|2026-03-01 00:45:10|1"
    assert merge.merge_call_batch(spark, store, line_table(spark, [line], "a.txt"))
    with pytest.raises(ValueError, match="a.txt was merged with 1 lines and now has 2"):
        merge.merge_call_batch(spark, store, line_table(spark, [line, line], "a.txt"))


def test_merge_retried_after_a_crash_counts_once(spark, scratch_dir, mid_dir, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    lines = spark.read.parquet(f"{mid_dir}/play_lines.parquet")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    store = merge.track_stats_store(f"{scratch_dir}/tracks")
    first, rest = lines.where(F.col("file").isin(files[:10])), lines.where(~F.col("file").isin(files[:10]))
    assert merge.merge_play_batch(spark, store, first)

    real_parquet = DataFrameWriter.parquet

    def crash_before_the_log(self, path, *args, **kwargs):
        if path.rstrip("/").endswith("/files"):
            raise RuntimeError("made-up crash before the merge log is written")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash_before_the_log)
    with pytest.raises(RuntimeError, match="made-up crash"):
        merge.merge_play_batch(spark, store, rest)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    # the half-done version is not visible, and retrying the batch overwrites it
    _same(store.table(spark), plays.track_stats(plays.play_records(first)))
    assert merge.merge_play_batch(spark, store, rest)
    _same(store.table(spark), plays.track_stats(plays.play_records(lines)))
