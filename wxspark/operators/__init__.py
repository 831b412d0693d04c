"""DataFrame-to-DataFrame operators over reports, catalogs and feed lines."""
