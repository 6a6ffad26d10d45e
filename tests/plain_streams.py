"""What the jobs on deliveries and alerts should find, by comparing all rows with each other."""

from __future__ import annotations

import calendar
from datetime import date, timedelta


def lost(records, copies):
    """Records (with value and timestamp) without a copy of the same value within five seconds."""
    arrived = {}
    for c in copies:
        arrived.setdefault(c["value"], []).append(c["timestamp"])
    return [r for r in records if not any(r["timestamp"] <= t <= r["timestamp"] + timedelta(seconds=5) for t in arrived.get(r["value"], []))]


def sent_once(records):
    def again(r, e):
        same = all(r[k] == e[k] for k in ("topic", "partition", "key", "value"))
        return same and e["offset"] < r["offset"] and abs(e["timestamp"] - r["timestamp"]) <= timedelta(minutes=1)

    return [r for r in records if not any(again(r, e) for e in records)]


def deliveries(files, gap=timedelta(minutes=10)):
    """(first landing, last landing, files, records) of files given as (landing, records)."""
    found = []
    for landed, records in sorted(files):
        if found and landed - found[-1][1] < gap:
            first, _, n, total = found.pop()
            found.append((first, landed, n + 1, total + records))
        else:
            found.append((landed, landed, 1, records))
    return found


def month_end(day: date, later: int) -> date:
    month = day.year * 12 + day.month - 1 + later
    return date(month // 12, month % 12 + 1, calendar.monthrange(month // 12, month % 12 + 1)[1])


def alerts(rows):
    """(loan, alert, period, old, new) for cleaned rows given as (loan, period, status, sort key)."""
    best = {}
    for loan, period, status, rank in rows:
        if (loan, period) not in best or rank < best[loan, period][0]:
            best[loan, period] = rank, status
    newest, found = max((p for _, p in best), default=None), []
    for loan in {loan for loan, _ in best}:
        periods = sorted(p for n, p in best if n == loan)
        for period, after in zip(periods, [*periods[1:], None]):
            status, silent = best[loan, period][1], month_end(period, 2)
            if (after is None or after > silent) and silent <= month_end(newest, 0):
                found.append((loan, "silent", silent, status, None))
            if after and best[loan, after][1] != status:
                found.append((loan, "status", after, status, best[loan, after][1]))
    return found
