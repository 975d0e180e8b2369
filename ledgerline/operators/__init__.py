"""DataFrame-to-DataFrame operators: mapping, filters, catalog, feeds, HLC, reference data, joins and scans."""
