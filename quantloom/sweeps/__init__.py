"""Parameter sweeps: backtest many strategy configurations in one job without materializing their positions."""
