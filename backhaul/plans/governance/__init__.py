"""Jobs for data quality, privacy, retention and warehouse layers."""
