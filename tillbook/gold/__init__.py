"""Gold-layer star schema: five dimensions, three detail fact tables, and the monthly summary with shortage flags."""
