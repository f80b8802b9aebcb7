"""The jobs.  Each public job takes ``(spark, tables_dir)``, reads the named
tables below ``tables_dir`` and returns a DataFrame; jobs that the monitors
depend on also write their table into the shared folder."""
