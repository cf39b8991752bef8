"""DataFrame-to-DataFrame operators: trades, symbols, bars, tickers and reports."""
