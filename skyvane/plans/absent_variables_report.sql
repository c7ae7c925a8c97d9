-- Per dataset, resolution and catalog variable: responses seen and responses where the variable is absent.
SELECT p.dataset, p.resolution, c.variable, count(*) AS n_payloads,
    count(*) FILTER (WHERE p.variables[c.position + 1] IS NULL
        OR (p.resolution = 'current' AND p.variables[c.position + 1].scalar IS NULL)
        OR (p.resolution <> 'current' AND p.variables[c.position + 1].floats IS NULL
            AND p.variables[c.position + 1].longs IS NULL)) AS n_absent
FROM payloads p JOIN catalog c ON c.resolution = p.resolution
GROUP BY 1, 2, 3
