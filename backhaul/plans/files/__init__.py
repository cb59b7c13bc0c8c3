"""Jobs for stored files: inventories, archives, encodings, workbooks and package manifests."""
