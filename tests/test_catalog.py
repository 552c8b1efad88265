"""Definition sync: the hand-worked snapshot cases."""

from __future__ import annotations

import datetime as dt

import pytest

from jobwatch import jobs

NOW = dt.datetime(2027, 1, 1)
OLD = dt.datetime(2026, 1, 1)
CATALOG_SCHEMA = (
    "job_id long, job_name string, folder string, application string, sub_application string, run_as string, "
    "node_id string, max_wait tinyint, cmd_line string, create_date timestamp_ntz, update_date timestamp_ntz"
)
PARAM_SCHEMA = "job_id long, param_type string, param_name string, param_value string, create_date timestamp_ntz, update_date timestamp_ntz"


def job_xml(name, folder="F", value="1", extra=""):
    return (
        f'<JOB JOBNAME="{name}" PARENT_FOLDER="{folder}" APPLICATION="A" SUB_APPLICATION="S" RUN_AS="r" '
        f'NODEID="n" MAXWAIT="2" CMDLINE="c"><VARIABLE NAME="V" VALUE="{value}"/>{extra}</JOB>'
    )


def stored(spark):
    cat = spark.createDataFrame(
        [(1, "A", "F", "A", "S", "r", "n", 2, "c", OLD, None),
         (2, "B", "F", "A", "S", "r", "n", 2, "c", OLD, None),
         (3, "C", "F", "A", "S", "r", "n", 2, "c", OLD, None)],
        CATALOG_SCHEMA,
    )
    params = spark.createDataFrame(
        [(1, "Variable", "V", "1", OLD, None), (2, "Variable", "V", "1", OLD, None),
         (3, "Variable", "V", "1", OLD, None), (99, "Variable", "V", "1", OLD, None)],
        PARAM_SCHEMA,
    )
    history = spark.createDataFrame([(40,)], "job_id long")
    return cat, params, history


def test_refresh_writes_jobs_parameters_and_rejects(spark, scratch):
    cat, params, history = stored(spark)
    docs = [("a.xml", f"<DEFTABLE>{job_xml('A')}{job_xml('B', folder='G', value='2')}{job_xml('D')}</DEFTABLE>"), ("notes.md", "no export")]
    landed = [(path, text, dt.datetime(2026, 12, 31)) for path, text in docs]

    def refresh(folder, landed, cat, params):
        exports = spark.createDataFrame(landed, "path string, content string, landed_at timestamp_ntz")
        for name, rows in {"definition_files": exports, "job_catalog": cat, "job_params": params, "run_history": history}.items():
            rows.write.parquet(f"{scratch}/{folder}/{name}.parquet")
        table = jobs.refresh_job_definitions(spark, f"{scratch}/{folder}")
        written = table.inputFiles()[0].rsplit("/", 2)[0]
        return [spark.read.parquet(f"{written}/{name}") for name in ("job", "job_params", "definition_rejects")]

    def rows(df):
        return sorted(map(tuple, df.collect()))

    job, param, rejects = refresh("first", landed, cat, params)
    assert [(r[0], r[1], r[2], r[9]) for r in rows(job)] == [(1, "A", "F", OLD), (2, "B", "G", NOW), (41, "D", "F", NOW)]
    assert [(*r[:4], r[4]) for r in rows(param)] == [(1, "Variable", "V", "1", OLD), (2, "Variable", "V", "2", NOW), (41, "Variable", "V", "1", NOW)]
    assert rejects.count() == 0
    again = refresh("second", landed, job, param)
    assert (rows(again[0]), rows(again[1])) == (rows(job), rows(param))
    broken = refresh("third", [*landed, ("b.xml", "<DEFTABLE><JOB", landed[0][2])], cat, params)
    assert [r[1] for r in rows(broken[0])] == ["A", "B", "C", "D"]
    assert [r.path for r in broken[2].collect()] == ["b.xml"]
