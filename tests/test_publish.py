"""Publishing, quarantine and the reply ledger: what stands after a job dies, and what the files hold."""

from __future__ import annotations

import glob
import json
import os

import pytest
from revlens.plans import files as plan_files
from revlens.plans import summaries
from revlens.operators import summaries as sm

AS_OF = "2025-01-02T03:04:05"


def _store(root) -> dict:
    found = {}
    for path in glob.glob(f"{root}/**/*.json", recursive=True):
        with open(path, encoding="utf-8") as file:
            found[os.path.relpath(path, root)] = json.load(file)
    return found


def _echo(log=None, die_after=None):
    """A made-up model that notes each completed call and can kill its worker process."""
    def factory():
        made = []

        def complete(prompt):
            if die_after is not None and len(made) == die_after:
                os._exit(1)
            made.append(prompt)
            if log:
                with open(log, "a", encoding="utf-8") as file:
                    file.write(f"{hash(prompt)}\n")
            return "* one\n* two"
        return complete
    return factory


def test_a_killed_task_repeats_no_completed_call(spark, tmp_path):
    prompts = spark.createDataFrame([(f"p{i}", s, f"prompt {i % 20} {s}") for i in range(25) for s in ("Pros", "Cons")],
                                    "product_name string, section string, prompt string")
    log, ledger = str(tmp_path / "calls"), str(tmp_path / "ledger")
    with pytest.raises(Exception):
        sm.generate_summaries(prompts, _echo(log, die_after=3), 2, ledger)
    with open(log) as file:
        assert 3 <= len(file.readlines()) < 40
    done = sm.generate_summaries(prompts, _echo(log), 2, ledger)
    assert done.where("reply_text is not null").count() == 50
    with open(log) as file:
        assert len(file.readlines()) == 40


def test_a_failed_call_is_made_again(spark, tmp_path):
    prompts = spark.createDataFrame([("p", "Pros", "x")], "product_name string, section string, prompt string")

    def failing():
        def complete(prompt):
            raise RuntimeError("busy")
        return complete

    assert sm.generate_summaries(prompts, failing, 1, str(tmp_path)).first().error_text == "busy"
    assert sm.generate_summaries(prompts, _echo(), 1, str(tmp_path)).first().reply_text == "* one\n* two"


def test_unreadable_files_are_quarantined(spark, odd_dir, tmp_path):
    bad = plan_files.corrupt_review_files(spark, odd_dir)
    plan_files.read_review_files(spark, odd_dir, str(tmp_path / "current"))
    plan_files.salvage_review_files(spark, odd_dir, str(tmp_path / "all"))
    for folder, rows in (("current", bad.where("is_current")), ("all", bad)):
        entries = {(d["file_id"], d["object_key"], d["reason"]) for d in _store(tmp_path / folder).values()}
        assert entries == {(r.file_id, r.object_key, r.reason) for r in rows.collect()}


def test_backfill_asks_once_for_equal_prompts(spark, sf001, tmp_path):
    log = str(tmp_path / "calls")
    rows = summaries.backfill_summaries(spark, sf001, _echo(log)).collect()
    prompts = {}
    for r in rows:
        prompts.setdefault((r.section, tuple(r.keywords)), []).append(r)
    with open(log) as file:
        assert len(file.readlines()) == len(prompts)
    written = {r.file_id: (r.written_at, r.file_id) for r in spark.read.parquet(f"{sf001}/review_files.parquet").collect()}
    for same in prompts.values():
        first = min((written[r.file_id] for r in same))[1]
        assert {r.source_file_id for r in same} == {first}
        assert [r.file_id for r in same if r.is_new_prompt] == [first]
        assert len({tuple(r.summary_lines) for r in same}) == 1
