"""The golden reports as a delimited text file (made up for the tests), with a
header line and some CRLF line endings."""

GOLDEN_TEXT = 'Time,VID,Spd,XWay,Lane,Dir,Seg,Pos\r\n0,1,89,0,1,0,10,16000\r\n30,1,90,0,1,0,10,17200\n60,1,91,0,1,0,11,18400\n90,1,91,0,1,0,12,19600\r\n0,10,70,0,1,0,52,83200\n30,10,70,0,1,0,52,84200\n60,10,70,0,1,0,53,85200\r\n90,10,70,0,1,0,54,86500\n120,10,70,0,1,0,55,88100\n150,10,70,0,1,0,56,89700\r\n180,10,71,0,1,0,56,90700\n210,10,20,0,1,0,57,91300\n0,11,40,1,1,1,56,90000\r\n90,11,40,1,1,1,55,88400\n180,11,40,1,1,1,54,86800\n270,11,40,1,1,1,53,85200\r\n360,11,40,1,1,1,52,83600\n390,11,40,1,1,1,51,83100\n0,12,80,0,1,0,52,83300\r\n30,12,80,0,1,0,53,84900\n60,12,80,0,1,0,53,86000\n90,12,80,0,1,0,55,88100\r\n120,12,80,0,1,0,56,89700\n150,12,80,0,1,0,57,91300\n0,13,60,0,1,0,52,83300\r\n30,13,60,0,1,0,53,84900\n210,13,60,0,1,0,54,86500\n240,13,60,0,1,0,55,88100\r\n270,13,64,0,1,0,56,89700\n300,13,60,0,1,0,57,91300\n0,14,80,0,1,0,52,83300\r\n30,14,80,0,1,0,53,84900\n211,14,80,0,1,0,54,86500\n241,14,80,0,1,0,55,88100\r\n271,14,80,0,1,0,56,89700\n0,20,0,0,1,0,5,8000\n30,20,0,0,1,0,5,8000\r\n60,20,0,0,1,0,5,8000\n0,21,0,0,1,0,5,8100\n30,21,0,0,1,0,5,8100\r\n60,21,0,0,1,0,5,8100\n90,21,0,0,1,0,5,8100\n120,21,0,0,1,0,5,8100\r\n0,22,0,0,1,0,5,8200\n30,22,0,0,1,0,5,8201\n60,22,0,0,1,0,5,8200\r\n90,22,0,0,1,0,5,8200\n0,23,0,0,1,1,5,8300\n30,23,0,0,1,1,5,8300\r\n60,23,15,0,1,1,5,8250\n9000,23,0,2,1,1,5,8300\n9030,23,0,2,1,1,5,8300\r\n'
