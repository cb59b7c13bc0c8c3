"""Jobs for a collection of semi-structured JSON documents."""
