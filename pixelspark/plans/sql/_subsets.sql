(SELECT unnest(['all', 'lesion']) AS subset)
