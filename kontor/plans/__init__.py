"""Jobs over a folder of input tables, each ``(spark, data_dir, ...) -> DataFrame``:
settlement and its reports (``settlement``), keyed-log jobs (``topics``),
corrections, statements and restores (``recovery``), approximate reports and the risk model (``analytics``) and the transaction
generator (``generate``). ``settlement_sql`` restates the rules in SQL for
cross-checks."""
