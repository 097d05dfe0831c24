"""DuckDB SQL stating what each statistics product and screen returns.

Written independently of the Spark plans, over tables registered under their
stored names, and used by the tests to check the Spark results. The mean is
rounded with integer arithmetic on the exact decimal sum, so ties round half
away from zero exactly as the published numbers do.
"""

from __future__ import annotations

from shiftlake.functions.constants import (
    AMINO_ACIDS,
    DNA_RESIDUES,
    RANGE_RULES,
    RNA_RESIDUES,
    STANDARD_RESIDUES,
    pseudo_atoms_for,
)


def _in(values) -> str:
    return "(" + ", ".join("'" + v + "'" for v in values) + ")"


def _rows(residues=None, others=False) -> str:
    where = f"Comp_ID IN {_in(residues)}" if residues else f"Comp_ID IS NOT NULL AND Comp_ID NOT IN {_in(STANDARD_RESIDUES)}"
    return (
        "SELECT Entry_ID AS entry_id, Comp_ID AS comp_id, Atom_ID AS atom_id, Atom_type AS atom_type, "
        "TRY_CAST(trim(Val, ' \t\n\r') AS DECIMAL(18,6)) AS val "
        f"FROM atom_chem_shift WHERE {where}"
    )


def _label(rules) -> str:
    if not rules:
        return "atom_id"
    cases = " ".join(
        f"WHEN comp_id = '{res}' AND atom_id IN {_in(members)} THEN '{label}'" for res, members, label in rules
    )
    return f"CASE {cases} ELSE atom_id END"


def _count(rules) -> str:
    if not rules:
        return "n"
    cases = " ".join(f"WHEN comp_id = '{res}' AND atom_id = '{label}' THEN n // {len(m)}" for res, m, label in rules)
    return f"CASE {cases} ELSE n END"


def _probe(rules) -> str:
    if not rules:
        return "atom_id"
    seen = {}
    for _res, members, label in rules:
        seen.setdefault(label, members[0])
    cases = " ".join(f"WHEN atom_id = '{label}' THEN '{probe}'" for label, probe in seen.items())
    return f"CASE {cases} ELSE atom_id END"


def _stats(source: str, rules) -> str:
    """Statistics of rows ``source`` (entry_id, comp_id, atom_id, val)."""
    return f"""
    SELECT comp_id, atom_id, CAST({_count(rules)} AS BIGINT) AS count,
           mn AS min, mx AS max,
           CASE WHEN n = 0 THEN NULL ELSE CAST(CAST(sign(sm) * ((abs(CAST(sm * 1000000 AS HUGEINT)) + 500 * n) // (1000 * n)) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) END AS avg,
           CAST(round(sd, 3) AS DECIMAL(18,3)) AS std
    FROM (
      SELECT comp_id, atom_id, count(val) AS n, min(val) AS mn, max(val) AS mx, sum(val) AS sm, stddev_samp(val) AS sd
      FROM (SELECT entry_id, comp_id, {_label(rules)} AS atom_id, val FROM ({source}) src) lab
      GROUP BY comp_id, atom_id
    ) g"""


def _outliers(stats: str, rows: str, rules, sigma: int = 3) -> str:
    return f"""
    WITH st AS ({stats}),
    b AS (SELECT comp_id, atom_id, {_probe(rules)} AS probe, avg - {sigma} * std AS lo, avg + {sigma} * std AS hi
          FROM st WHERE std IS NOT NULL),
    h AS (SELECT b.comp_id, b.atom_id, count(*) AS hits FROM ({rows}) r
          JOIN b ON r.comp_id = b.comp_id AND r.atom_id = b.probe
          WHERE r.val < b.lo OR r.val > b.hi GROUP BY b.comp_id, b.atom_id)
    SELECT st.*, CAST(coalesce(h.hits, 0) AS INTEGER) AS num_outliers
    FROM st LEFT JOIN h ON st.comp_id = h.comp_id AND st.atom_id = h.atom_id"""


AROMATIC_ENTRIES_SQL = """
SELECT DISTINCT c.Entry_ID AS entry_id
FROM chem_comp c JOIN chem_comp_bond b ON b.Comp_ID = c.ID AND b.Entry_ID = c.Entry_ID
WHERE c.Aromatic = 'yes' OR b.Aromatic_flag = 'yes' OR b.Value_order = 'AROM'
"""

GLOBAL_EXCLUSIONS_SQL = f"""
SELECT entry_id FROM ({AROMATIC_ENTRIES_SQL}) a WHERE entry_id IS NOT NULL
UNION
SELECT Entry_ID FROM entity WHERE Paramagnetic = 'yes' AND Entry_ID IS NOT NULL
"""


def _rule_sql(rule) -> str:
    residues, atoms, atom_type, except_atoms, low, high = rule
    conds = []
    if residues:
        conds.append(f"comp_id IN {_in(residues)}")
    if atoms:
        conds.append(f"atom_id IN {_in(atoms)}")
    if atom_type:
        conds.append(f"atom_type = '{atom_type}'")
    if except_atoms:
        conds.append(f"atom_id NOT IN {_in(except_atoms)}")
    outside = []
    if low is not None:
        outside.append(f"val < {low}")
    if high is not None:
        outside.append(f"val > {high}")
    return "(" + " AND ".join(conds + ["(" + " OR ".join(outside) + ")"]) + ")"


RANGE_RULE_SCREEN_SQL = f"""
SELECT DISTINCT entry_id FROM ({_rows(AMINO_ACIDS)}) r
WHERE val IS NOT NULL AND ({' OR '.join(_rule_sql(r) for r in RANGE_RULES)})
"""


def _sigma(residues) -> str:
    rows = _rows(residues)
    return f"""
    SELECT DISTINCT r.entry_id FROM ({rows}) r
    JOIN ({_stats(rows, ())}) s ON r.comp_id = s.comp_id AND r.atom_id = s.atom_id
    WHERE s.std IS NOT NULL AND (r.val < s.avg - 8 * s.std OR r.val > s.avg + 8 * s.std)"""


def _excluded(family: str, residues) -> str:
    parts = [GLOBAL_EXCLUSIONS_SQL, _sigma(residues)]
    if family == "aa":
        parts.append(RANGE_RULE_SCREEN_SQL)
    return " UNION ".join(f"SELECT entry_id FROM ({p}) x{i}" for i, p in enumerate(parts))


def _screened(family: str, residues) -> str:
    return (
        f"SELECT * FROM ({_rows(residues)}) r "
        f"WHERE r.entry_id NOT IN (SELECT entry_id FROM ({_excluded(family, residues)}) e)"
    )


_FAMILIES = {"rna": RNA_RESIDUES, "dna": DNA_RESIDUES, "aa": AMINO_ACIDS}
_COLLAPSED = {"rna": False, "dna": True, "aa": True}


def _full(family: str) -> str:
    res = _FAMILIES[family]
    rules = pseudo_atoms_for(res) if _COLLAPSED[family] else ()
    return _outliers(_stats(_rows(res), rules), _rows(res), rules)


def _filtered(family: str) -> str:
    res = _FAMILIES[family]
    rules = pseudo_atoms_for(res) if _COLLAPSED[family] else ()
    return _outliers(_stats(_screened(family, res), rules), _rows(res), rules)


STATS_RNA_FULL_SQL = _full("rna")
STATS_RNA_FILTERED_SQL = _filtered("rna")
STATS_DNA_FULL_SQL = _full("dna")
STATS_DNA_FILTERED_SQL = _filtered("dna")
STATS_AA_FULL_SQL = _full("aa")
STATS_AA_FILTERED_SQL = _filtered("aa")
STATS_NONSTANDARD_SQL = _stats(_rows(others=True), ())
STATS_DNA_VALIDATOR_SQL = _stats(_screened("dna", DNA_RESIDUES), ())
STATS_AA_VALIDATOR_SQL = _stats(_screened("aa", AMINO_ACIDS), ())

SIGMA_SCREEN_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS family, entry_id FROM ({_sigma(res)}) s_{f}" for f, res in _FAMILIES.items()
)
FAMILY_EXCLUSIONS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{f}' AS family, entry_id FROM ({_excluded(f, res)}) e_{f}" for f, res in _FAMILIES.items()
)

ENTRY_SHIFT_SUMMARY_SQL = f"""
WITH x AS ({FAMILY_EXCLUSIONS_SQL})
SELECT Entry_ID AS entry_id,
       count(*) FILTER (WHERE Comp_ID IN {_in(RNA_RESIDUES)}) AS rna,
       count(*) FILTER (WHERE Comp_ID IN {_in(DNA_RESIDUES)}) AS dna,
       count(*) FILTER (WHERE Comp_ID IN {_in(AMINO_ACIDS)}) AS aa,
       count(*) FILTER (WHERE Comp_ID IS NOT NULL AND Comp_ID NOT IN {_in(STANDARD_RESIDUES)}) AS other,
       Entry_ID IN (SELECT entry_id FROM x WHERE family = 'rna') AS excluded_rna,
       Entry_ID IN (SELECT entry_id FROM x WHERE family = 'dna') AS excluded_dna,
       Entry_ID IN (SELECT entry_id FROM x WHERE family = 'aa') AS excluded_aa
FROM atom_chem_shift GROUP BY Entry_ID
"""


def _family_case(col: str) -> str:
    return "CASE " + " ".join(f"WHEN {col} IN {_in(res)} THEN '{f}'" for f, res in _FAMILIES.items()) + " END"


def _contributions() -> str:
    rules = tuple(r for f, res in _FAMILIES.items() if _COLLAPSED[f] for r in pseudo_atoms_for(res))
    rows = f"SELECT *, {_family_case('comp_id')} AS family FROM ({_rows(STANDARD_RESIDUES)}) s"
    full = " UNION ALL ".join(f"SELECT '{f}' AS family, * FROM ({_full(f)}) f_{f}" for f in _FAMILIES)
    probes = " UNION ALL ".join(
        f"SELECT family, comp_id, atom_id, {_probe(pseudo_atoms_for(res) if _COLLAPSED[f] else ())} AS probe, "
        f"avg - 3 * std AS lo, avg + 3 * std AS hi FROM fs WHERE family = '{f}' AND std IS NOT NULL"
        for f, res in _FAMILIES.items()
    )
    return f"""
    WITH r AS ({rows}),
    fs AS ({full}),
    b AS ({probes}),
    v AS (SELECT family, comp_id, {_label(rules)} AS atom_id, entry_id, count(val) AS n FROM r
          GROUP BY ALL),
    h AS (SELECT b.family, b.comp_id, b.atom_id, r.entry_id, count(*) AS o FROM r
          JOIN b ON r.comp_id = b.comp_id AND r.atom_id = b.probe
          WHERE r.val < b.lo OR r.val > b.hi GROUP BY ALL),
    vh AS (SELECT coalesce(v.family, h.family) AS family, coalesce(v.comp_id, h.comp_id) AS comp_id,
                  coalesce(v.atom_id, h.atom_id) AS atom_id, coalesce(v.entry_id, h.entry_id) AS entry_id,
                  coalesce(v.n, 0) AS n, coalesce(h.o, 0) AS o
           FROM v FULL OUTER JOIN h ON v.family = h.family AND v.comp_id = h.comp_id
                AND v.atom_id = h.atom_id AND v.entry_id = h.entry_id),
    t AS (SELECT family, comp_id, atom_id, sum(n) AS total FROM vh GROUP BY ALL),
    x AS ({FAMILY_EXCLUSIONS_SQL})
    SELECT vh.family, vh.comp_id, vh.atom_id, vh.entry_id, CAST(vh.n AS BIGINT) AS "values",
           CASE WHEN t.total > 0 THEN vh.n / t.total END AS share, CAST(vh.o AS BIGINT) AS outliers,
           NOT EXISTS (SELECT 1 FROM x WHERE x.family = vh.family AND x.entry_id = vh.entry_id) AS kept
    FROM vh JOIN t ON vh.family = t.family AND vh.comp_id = t.comp_id AND vh.atom_id = t.atom_id"""


STATS_ENTRY_CONTRIBUTIONS_SQL = _contributions()


def _screening_impact() -> str:
    parts = []
    for f, res in _FAMILIES.items():
        rules = pseudo_atoms_for(res) if _COLLAPSED[f] else ()
        full = _stats(_rows(res), rules)
        filtered = _stats(_screened(f, res), rules)
        parts.append(f"""
    SELECT '{f}' AS family, a.comp_id, a.atom_id, a.count AS full_count,
           CAST(coalesce(b.count, 0) AS BIGINT) AS filtered_count,
           CAST(a.count - coalesce(b.count, 0) AS BIGINT) AS removed,
           CAST(b.avg - a.avg AS DECIMAL(18,3)) AS avg_change,
           CAST(b.std - a.std AS DECIMAL(18,3)) AS std_change
    FROM ({full}) a LEFT JOIN ({filtered}) b ON a.comp_id = b.comp_id AND a.atom_id = b.atom_id""")
    return " UNION ALL ".join(parts)


SCREENING_IMPACT_SQL = _screening_impact()
