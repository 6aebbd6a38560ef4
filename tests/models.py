"""Plain-Python replays of the timer-driven jobs, one event at a time, used as
brute-force references for the distributed versions."""

from __future__ import annotations

from collections import Counter

import pandas as pd


def to_ms(series: pd.Series) -> pd.Series:
    return series.map(lambda t: int(round(t.timestamp() * 1000)))


def rising_alerts(readings: pd.DataFrame, wait: int = 1000) -> Counter:
    out = []
    r = readings[readings.temperature.notna()].assign(ms=lambda x: to_ms(x.ts)).sort_values(["ms", "seq"])
    for sid, g in r.groupby("sensor_id"):
        last, timer = None, None
        for ms, t in zip(g.ms, g.temperature):
            while timer is not None and timer < ms:
                out.append((sid, timer, last))
                timer = None
            if last is None or t < last:
                timer = None
            elif t > last and timer is None:
                timer = ms + wait
            last = t
        if timer is not None:
            out.append((sid, timer, last))
    return Counter(out)


def periodic_reports(readings: pd.DataFrame, delay: int = 10_000) -> Counter:
    out = []
    r = readings.assign(ms=lambda x: to_ms(x.arrived_at)).sort_values(["ms", "seq"])
    for sid, g in r.groupby("sensor_id"):
        timer, n = None, 0
        for ms in g.ms:
            while timer is not None and timer < ms:
                out.append((sid, timer, n))
                timer = None
            n += 1
            if timer is None:
                timer = ms + delay
        if timer is not None:
            out.append((sid, timer, n))
    return Counter(out)


def gate_passes(readings: pd.DataFrame, controls: pd.DataFrame) -> Counter:
    out = []
    c = controls[controls.duration_ms.notna()]
    for sid, g in readings.groupby("sensor_id"):
        cs = c[c.sensor_id == sid]
        events = [(t, 0, None) for t in to_ms(cs.ts)]
        events += [(t + int(d), 2, None) for t, d in zip(to_ms(cs.ts), cs.duration_ms)]
        events += [(a, 1, s) for a, s in zip(to_ms(g.arrived_at), g.seq)]
        events.sort(key=lambda e: (e[0], e[1]))
        is_open = False
        for t, kind, seq in events:
            if kind == 0:
                is_open = True
            elif kind == 2:
                is_open = False
            elif is_open:
                out.append(seq)
    return Counter(out)


def reconcile(orders: pd.DataFrame, pays: pd.DataFrame, wait: int = 5000) -> Counter:
    o = orders[orders.event_type == "pay"]
    rows = [(oid, ms, 0, seq, None) for oid, ms, seq in zip(o.order_id, to_ms(o.ts), o.seq)]
    rows += [(oid, ms, 1, seq, p) for oid, ms, seq, p in zip(pays.order_id, to_ms(pays.ts), pays.seq, pays.event_type)]
    by: dict = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    out = []
    for oid, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        slot = {0: None, 1: None}
        timers: list = []

        def flush(t):
            if slot[0]:
                out.append(("order_only", oid, slot[0][0], None, None, t))
                slot[0] = None
            if slot[1]:
                out.append(("pay_only", oid, None, slot[1][0], slot[1][1], t))
                slot[1] = None

        for _, ms, side, _, provider in rs:
            while timers and timers[0] < ms:
                flush(timers.pop(0))
            other = slot[1 - side]
            if other:
                if side == 0:
                    out.append(("matched", oid, ms, other[0], other[1], ms))
                else:
                    out.append(("matched", oid, other[0], ms, provider, ms))
                slot[1 - side] = None
            else:
                slot[side] = (ms, provider)
                timers.append(ms + wait)
        while timers:
            flush(timers.pop(0))
    return Counter(out)
