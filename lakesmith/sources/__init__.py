"""Sources: input tables, landing-file manifests, CSV / JSON / XLSX / JDBC readers."""
