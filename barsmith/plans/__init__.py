"""Jobs: each reads the stored tables under a data folder, runs one operator chain and
returns its result DataFrame. Reference SQL (DuckDB dialect, tables as views under
their own names) sits beside a job where SQL can state its result."""
