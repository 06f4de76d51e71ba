"""Reference conversation repair without the Viterbi decoder, using brute force or dynamic programming."""

import re
from hashlib import sha256
from itertools import pairwise, product

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")
# An edit script is ``(cost, audit, turns)``. These are the possible insertions between two rows.
INSERT_SCRIPTS = [
    (2 * len(inserted), "I" * len(inserted), [(role, "") for role in inserted])
    for inserted in ((), ROLES[:1], ROLES[1:], ROLES)
]


def sort_and_flag_turns(rows):
    """Sort ``(turn, role, text)`` rows with nulls first and append each row's fault type."""
    flagged, seen = [], set()
    for turn, role, text in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))
        flagged.append((turn, role or "?", text, fault))
    return flagged


def list_edit_scripts(role, text, fault):
    """Return one script for each possible edit of a row."""
    scripts = [(3, "D", [])]
    if fault not in ("blank", "duplicate"):
        penalty = fault == "truncated"
        scripts += [
            (0 + penalty, "K", [(role, text)]),
            *((2 + penalty, "R", [(new_role, text)]) for new_role in ROLES),
        ]
    return scripts


def concat_scripts(*scripts):
    costs, audits, turns = zip(*scripts)
    return sum(costs), "".join(audits), [turn for part in turns for turn in part]


def get_role_initials(script):
    return "".join(role[0] for role, _ in script[2])


def choices(rows):
    return [
        INSERT_SCRIPTS,
        *(
            options
            for _, *row in rows
            for options in (list_edit_scripts(*row), INSERT_SCRIPTS)
        ),
    ]


def best_of_all_scripts(rows):
    return min(
        script
        for parts in product(*choices(rows))
        if VALID_ROLE_PATTERN.fullmatch(
            get_role_initials(script := concat_scripts(*parts))
        )
    )


def best_by_table(rows):
    """Find the cheapest valid script by dynamic programming, keeping the best full script per last role initial."""
    scripts = [(0, "", [])]
    for options in choices(rows):
        extended = sorted(
            (
                concat_scripts(script, option)
                for script in scripts
                for option in options
            ),
            reverse=True,
        )
        scripts = {
            get_role_initials(script)[-1:]: script
            for script in extended
            if re.fullmatch("s?(ua)*u?", get_role_initials(script))
        }
        scripts = scripts.values()
    return min(
        script
        for script in scripts
        if VALID_ROLE_PATTERN.fullmatch(get_role_initials(script))
    )


def report(rows, search=best_by_table):
    rows = sort_and_flag_turns(rows)
    cost, audit, repaired = search(rows)
    turns = {turn for turn, *_ in rows} - {None}
    faults = [fault for *_, fault in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][0] + current[1][0] not in ("su", "ua", "au")
            for previous, current in pairwise(rows)
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
