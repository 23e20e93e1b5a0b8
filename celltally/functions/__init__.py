"""Column expressions: SQL snippets where built-ins suffice, Arrow UDFs for per-base scans."""
