"""Jobs over a folder of tables: bronze landing, silver, gold star, marts, retail and data-quality reports."""
