"""SQL over the registered views."""

from __future__ import annotations

from jobwatch import jobs


def test_views_answer_by_name(spark, sf001):
    waiting = {(r.father_job_name, r.child_job_name): r for r in jobs.jobs_waiting_on_blacklisted(spark, sf001).collect()}
    listed = {}
    for r in spark.table("blacklist_aging").collect():
        listed.setdefault(r.job_name.lower(), []).append(r)
    want = {}
    for r in spark.table("job_dependencies").collect():
        if matches := listed.get((r.father_job_name or "").lower()):
            days = max((m.days_in_blacklist for m in matches if m.days_in_blacklist is not None), default=None)
            want[r.father_job_name, r.child_job_name] = (days, sorted({m.project_name for m in matches if m.project_name is not None}))
    assert want and {k: (r.days_in_blacklist, r.project_names) for k, r in waiting.items()} == want
