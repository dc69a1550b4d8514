"""Made-up API pages and run logs for tests (not real feed data)."""

import datetime as dt
import json

PAGE_COLUMNS = ("page_id long, run_id long, fetched_at timestamp, where_clause string, order_clause string, "
                "page_offset long, page_limit int, http_status int, payload string")
RUN_COLUMNS = ("run_id long, load_id string, job_name string, started_at timestamp, finished_at timestamp, "
               "status string, full_refresh boolean, cursor_start timestamp, cursor_end timestamp, page_limit int")


def page(page_id, run_id, fetched_at, records=None, status=200, payload=None):
    body = payload if payload is not None else json.dumps(records)
    return (page_id, run_id, dt.datetime.fromisoformat(fetched_at), "created_date >= 'x'", "created_date ASC",
            0, 1000, status, body)


def run(run_id, status, started, cursor_end=None, job="service_requests_daily"):
    s = dt.datetime.fromisoformat(started)
    end = dt.datetime.fromisoformat(cursor_end) if cursor_end else None
    return (run_id, f"load-{run_id}", job, s, s if status == "completed" else None, status, False,
            s - dt.timedelta(days=1), end, 1000)


def record(key, created, **extra):
    rec = {"unique_key": key, "created_date": created, "status": "Open"}
    rec.update(extra)
    return rec
