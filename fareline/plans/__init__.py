"""Reports and analyses of riders, fares and demand, as DataFrame plans."""
