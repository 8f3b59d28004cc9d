-- Bellman-Ford over relations named `links` (src, dst, step) and `origins` (origin).
WITH RECURSIVE best (origin, node, cost, hops, previous) USING KEY (origin, node) AS (
    SELECT origin, origin, 0::BIGINT, 0, origin FROM origins
    UNION ALL (
        SELECT b.origin, dst, b.cost + step, b.hops + 1, src
        FROM best b
        JOIN links ON src = b.node
        LEFT JOIN recurring.best known ON known.origin = b.origin AND known.node = dst
        WHERE known.cost IS NULL OR b.cost + step < known.cost
        QUALIFY row_number() OVER (PARTITION BY b.origin, dst ORDER BY b.cost + step, src) = 1
    )
)
FROM best WHERE hops > 0
