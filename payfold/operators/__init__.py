"""Schema-independent relational building blocks: top rows per group, top-k,
child totals, anti joins and ordered carry-forward scans."""
