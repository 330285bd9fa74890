"""Brute-force reference implementations for expected results that can't be expressed in SQL."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import pairwise

from tests.support import EPOCH

TICK = dt.timedelta(seconds=3)


@dataclass
class FilterResult:
    counters: Counter
    admitted: Counter = field(default_factory=Counter)
    dropped: Counter = field(default_factory=Counter)
    bans: Counter = field(default_factory=Counter)
    listed: set[str] = field(default_factory=set)
    clicks: list[tuple] = field(default_factory=list)

    def served(self, now: dt.datetime) -> list[tuple]:
        """Return the expected serving store rows after the run."""
        counts = Counter()
        ad_counts = defaultdict(Counter)
        minute_counts = defaultdict(Counter)
        for event_time, area, city, user, ad in self.clicks:
            day = event_time.date()
            minute = event_time.replace(second=0, microsecond=0)
            counts.update(
                [
                    ("date-user-ads", f"{day}:{user}:{ad}"),
                    ("day-area-city-ads", f"{day}:{area}:{city}:{ad}"),
                ]
            )
            ad_counts[f"top3_ads_per_day:{day}", area][ad] += 1
            if minute <= now < minute + dt.timedelta(minutes=3):
                minute_counts["last_hour_ads_click", ad][minute] += 1

        def to_json(pairs: Iterable[tuple]) -> str:
            return json.dumps(
                [dict([pair]) for pair in pairs],
                separators=(",", ":"),
                ensure_ascii=False,
            )

        return [
            *(("blackList", user, "1") for user in self.listed),
            *((*key, str(count)) for key, count in counts.items()),
            *(
                (
                    *key,
                    to_json(
                        sorted(by_ad.items(), key=lambda item: (-item[1], item[0]))[:3]
                    ),
                )
                for key, by_ad in ad_counts.items()
            ),
            *(
                (
                    *key,
                    to_json((f"{ts:%H:%M}", by_minute[ts]) for ts in sorted(by_minute)),
                )
                for key, by_minute in minute_counts.items()
            ),
        ]

    def tallies(self) -> list[tuple]:
        return [
            (user, self.admitted[user], self.dropped[user], self.bans[user])
            for user in self.admitted | self.dropped
        ]


def run_fraud_filter(
    records: Iterable[dict],
    edits: Iterable[dict] = (),
    carried: Iterable[dict] = (),
    threshold=60,
    separator=":",
) -> FilterResult:
    """Simulate the fraud filter sequentially, one ``TICK`` interval at a time."""
    clicks_by_tick = defaultdict(list)
    for record in records:
        if match := re.match(
            r"([0-9]{1,13}) ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+)", record["value"] or ""
        ):
            event_time, (area, city, user, ad) = (
                EPOCH + dt.timedelta(milliseconds=int(match[1])),
                match.groups()[1:],
            )
            counter_key = separator.join([str(event_time.date()), user, ad])
            clicks_by_tick[(record["arrival_time"] - EPOCH) // TICK].append(
                (user, counter_key, (event_time, area, city, user, ad))
            )

    result = FilterResult(
        Counter({row["counter_field"]: row["counter_value"] for row in carried})
    )
    pending_edits = sorted(edits, key=lambda edit: (edit["edited_at"], edit["edit_id"]))

    def apply_edits(until: dt.datetime) -> None:
        while pending_edits and pending_edits[0]["edited_at"] <= until:
            edit = pending_edits.pop(0)
            (result.listed.add if edit["banned"] else result.listed.discard)(
                edit["userid"]
            )

    for tick, clicks in sorted(clicks_by_tick.items()):
        apply_edits(EPOCH + tick * TICK)
        admitted = [click for click in clicks if click[0] not in result.listed]
        result.dropped.update(user for user, *_ in clicks if user in result.listed)
        result.admitted.update(user for user, *_ in admitted)
        result.counters.update(counter_key for _, counter_key, _ in admitted)
        result.clicks += [fields for *_, fields in admitted]
        users_to_ban = {
            user
            for user, counter_key, _ in admitted
            if result.counters[counter_key] > threshold
        }
        result.bans.update(users_to_ban)
        result.listed |= users_to_ban
    apply_edits(dt.datetime.max)
    return result


def group_sorted_sessions(actions: Iterable[dict], tiebreaker) -> dict[str, list[dict]]:
    sessions = defaultdict(list)
    for row in actions:
        if row["session_id"] is not None and row["action_time"] is not None:
            sessions[row["session_id"]].append(row)
    return {
        session_id: sorted(rows, key=lambda row: (row["action_time"], tiebreaker(row)))
        for session_id, rows in sessions.items()
    }


def count_product_transitions(actions: Iterable[dict]) -> Counter:
    clicks = [row for row in actions if (row["click_product_id"] or 0) > 0]
    return Counter(
        (src, dst)
        for rows in group_sorted_sessions(
            clicks, lambda row: row["click_product_id"]
        ).values()
        for src, dst in pairwise(row["click_product_id"] for row in rows)
        if src != dst
    )


def modularity(edge_weights: Counter, community: dict) -> float:
    total_weight = edge_weights.total()
    volumes = Counter()
    for edge, weight in edge_weights.items():
        for node in edge:
            volumes[community[node]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in edge_weights.items()
        if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    scores_and_labels = list(scores_and_labels)
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
