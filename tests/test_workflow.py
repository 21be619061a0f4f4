import os

from site_helpers import tables_dir
from tagwise.plans import workflow
from tagwise.session import new_run_folder

import pytest


def _mtimes(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            out[os.path.join(base, f)] = os.stat(os.path.join(base, f)).st_mtime_ns
    return out


def test_resume_runs_only_unfinished_stages(spark, monkeypatch):
    d = tables_dir("sf0.01")
    root = new_run_folder(spark, "run-all-test")
    first = {r["position"]: r["finished"] for r in workflow.run_all(spark, d, root, stop_after=2).collect()}
    assert first == {1: True, 2: True, 3: False, 4: False}
    write = workflow.association.mine_tag_associations

    def stop_late(*args):
        write(*args)
        raise RuntimeError("stopped")
    monkeypatch.setattr(workflow.association, "mine_tag_associations", stop_late)
    with pytest.raises(RuntimeError):
        workflow.run_all(spark, d, root)
    monkeypatch.setattr(workflow.association, "mine_tag_associations", write)
    before = _mtimes(workflow.stage_dir(spark, root, 1)) | _mtimes(workflow.stage_dir(spark, root, 2))
    done = {r["position"]: r["finished"] for r in workflow.run_all(spark, d, root).collect()}
    assert done == {1: True, 2: True, 3: True, 4: True}
    after = _mtimes(workflow.stage_dir(spark, root, 1)) | _mtimes(workflow.stage_dir(spark, root, 2))
    assert before == after
    reports = os.listdir(workflow.stage_dir(spark, root, 4))
    assert len([r for r in reports if r.endswith(".txt")]) == 4
