['CONTRACT_SOURCE_SYSTEM', 'CONTRACT_SOURCE_SYSTEM_ID', 'SOURCE_SYSTEM_ID', 'TRANSACTION_TYPE', 'TRANSACTION_DIRECTION',
 'CONFORMED_VALUE', 'BUSINESS_DATE', 'CREATION_DATE', 'SYSTEM_TIMESTAMP', 'NSE_ID']
