"""Reference SQL (DuckDB dialect) for the link-graph jobs, over a view ``link_lines``.

The iterative jobs unroll their rounds into one common table expression each.
"""

EDGES = r"""
tokens AS (SELECT regexp_extract_all(line, '\S+') AS t FROM link_lines),
edges AS (SELECT DISTINCT t[1] AS src, t[2] AS dst FROM tokens WHERE len(t) >= 2),
degrees AS (SELECT src, count(*) AS degree FROM edges GROUP BY src),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
"""

ADJACENCY_LISTS = f"""
WITH {EDGES}
SELECT src, CAST(count(*) AS INTEGER) AS degree, list_sort(list(dst)) AS destinations FROM edges GROUP BY src
"""

TRANSITION_MATRIX = f"""
WITH {EDGES}
SELECT e.dst AS row_id, e.src AS col_id, 1.0 / d.degree AS value FROM edges e JOIN degrees d ON d.src = e.src
"""

LINK_MATRIX_VECTOR_PRODUCT = f"""
WITH {EDGES}
SELECT e.dst AS row_id, sum(1.0 / d.degree) AS value FROM edges e JOIN degrees d ON d.src = e.src GROUP BY e.dst
"""


def pagerank_sql(iterations: int = 10, damping: float = 0.85, keep_all_nodes: bool = False) -> str:
    rounds = []
    if keep_all_nodes:
        rounds.append("r0 AS (SELECT node, 1.0 AS rank FROM nodes)")
    else:
        rounds.append("r0 AS (SELECT src AS node, 1.0 AS rank FROM degrees)")
    for t in range(1, iterations + 1):
        got = (f"SELECT e.dst AS node, sum(r.rank / d.degree) AS got FROM r{t - 1} r "
               f"JOIN edges e ON e.src = r.node JOIN degrees d ON d.src = e.src GROUP BY e.dst")
        if keep_all_nodes:
            rounds.append(f"r{t} AS (SELECT n.node, {1 - damping} + {damping} * coalesce(g.got, 0.0) AS rank "
                          f"FROM nodes n LEFT JOIN ({got}) g ON g.node = n.node)")
        else:
            rounds.append(f"r{t} AS (SELECT node, {1 - damping} + {damping} * got AS rank FROM ({got}))")
    return f"WITH {EDGES}, " + ", ".join(rounds) + f" SELECT node, rank FROM r{iterations}"


PAGERANK = pagerank_sql()
PAGERANK_ALL_NODES = pagerank_sql(keep_all_nodes=True)
PAGERANK_TOP_PAGES = f"SELECT node, rank FROM ({PAGERANK}) ORDER BY rank DESC, node LIMIT 10"


def stochastic_pagerank_sql(beta: float = 0.8, iterations: int = 10) -> str:
    rounds = ["n AS (SELECT count(*) AS n FROM nodes)",
              "v0 AS (SELECT node, 1.0 / (SELECT n FROM n) AS rank FROM nodes)"]
    for t in range(1, iterations + 1):
        got = (f"SELECT e.dst AS node, sum(v.rank / d.degree) AS got FROM v{t - 1} v "
               f"JOIN edges e ON e.src = v.node JOIN degrees d ON d.src = e.src GROUP BY e.dst")
        rounds.append(f"v{t} AS (SELECT x.node, {beta} * coalesce(g.got, 0.0) + {1 - beta} / (SELECT n FROM n) "
                      f"AS rank FROM nodes x LEFT JOIN ({got}) g ON g.node = x.node)")
    union = " UNION ALL ".join(f"SELECT {t} AS iteration, node, rank FROM v{t}" for t in range(1, iterations + 1))
    return f"WITH {EDGES}, " + ", ".join(rounds) + f" {union}"


STOCHASTIC_PAGERANK = stochastic_pagerank_sql()
