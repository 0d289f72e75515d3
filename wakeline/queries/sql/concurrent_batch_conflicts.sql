FROM ({conflicts})
