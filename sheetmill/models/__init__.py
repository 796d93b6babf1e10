"""Models fitted on the cluster: sheet topics, layout proposals, trade forecasts and revisions."""
