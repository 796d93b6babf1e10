"""Jobs that build and analyze reconciled trade, GDP and investment time series from extracted figures."""
