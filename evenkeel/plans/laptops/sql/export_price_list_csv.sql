{{model_avg_prices}}
