-- Without the run's time.
{transactions}
